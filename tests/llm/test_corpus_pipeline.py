from hashlib import sha256

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(500, 20)


def write_corpus(spark, output_dir, docs):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(70)} | {
        70: generate_text(70, 100_000)
    }
    footer = generate_text(600, 6)
    input_texts = {
        doc_id: f"{text}\n{footer}" if doc_id < 8 else text
        for doc_id, text in clean_texts.items()
    }
    dropped_by_stage = {
        "language_id": {
            100: None,
            101: "",
            102: "12 34",
            103: generate_text(1, 60, "ru"),
        },
        "line_dedup": {110: footer},
        "near_duplicates": {120: clean_texts[20], 121: f"{clean_texts[21]} then"},
        "decontamination": {130: f"{generate_text(700, 50)} {BENCHMARK_TEXT}"},
    }
    for texts in dropped_by_stage.values():
        input_texts |= texts
    ids = [*input_texts, 30]
    langs = ["en" if doc_id < 65 else None for doc_id in ids]
    sources = [f"site{doc_id % 9}" for doc_id in ids]
    docs = documents(
        spark,
        [input_texts[doc_id] for doc_id in ids],
        ids,
        langs,
        [*sources[:-1], None],
    )
    docs = with_conflicting_columns(docs, "removed", "verdict", "document", "score")

    encoded_by_id = collect_by_id(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, docs), f"{tmp_path}/out"
        )
    )
    remaining_ids = set(input_texts)
    for name, texts in dropped_by_stage.items():
        stage_df, remaining_ids = spark.read.parquet(
            f"{tmp_path}/out/{name}"
        ), remaining_ids - set(texts)
        assert stage_df.dtypes == docs.dtypes
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids
    expected = clean_texts | {0: input_texts[0]}
    assert {
        doc_id: (row.decoded_sha256, row.n_chars)
        for doc_id, row in encoded_by_id.items()
    } == {
        doc_id: (sha256(text.encode()).hexdigest(), len(text))
        for doc_id, text in expected.items()
    }


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )
