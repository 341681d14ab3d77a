from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import assert_matches_named_query, assert_rows_equal
from ticscope.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    run_boilerplate_removal,
)
from ticscope.llm.corpus import skew_join


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        ("a", "Menu\nstory one\n\nOur motto\nPair\n"),
        ("a", "Our motto\nOur motto\nOur motto"),
        ("b", " Menu\t\r\nstory two\n\nPair\nMenu"),
        ("", "Menu"),
        (None, "Pair\nmenu\nMenu\n"),
        ("c", None),
    ]
    docs = documents(
        spark, [text for _, text in rows], sources=[source for source, _ in rows]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    expected = [
        "story one\n\nOur motto\nPair\n",
        rows[1][1],
        "story two\n\nPair",
        "",
        "Pair\nmenu\n",
        None,
    ]
    lengths = [None if text is None else len(text) for text in expected]
    assert_rows_equal(
        cleaned_df.select("text", "n_chars", "n_removed"),
        zip(expected, lengths, [1, 0, 2, 1, 1, 0]),
    )
    assert not uses_python_workers(cleaned_df) and not uses_python_workers(
        extract_line_occurrences(docs, "source")
    )


def test_threshold_is_exact_with_low_precision_sketch(spark):
    """Line ``n`` appears on ``n`` sites, and a 256-register sketch has an estimation error of several percent."""
    lines = F.transform(
        F.sequence(F.col("id") + 1, F.lit(320)),
        lambda n_sites: F.concat(F.lit("on "), n_sites),
    )
    docs = spark.range(0, 320, 1, 3).select(
        F.col("id").alias("doc_id"), F.array_join(lines, "\n").alias("text"), "id"
    )
    cleaned_df = remove_boilerplate(docs, site="id", min_sites=200, sketch_bits=8)
    assert collect_by_id(cleaned_df)[0].text.split("\n") == [
        f"on {n_sites}" for n_sites in range(1, 200)
    ]


def test_keep_first_with_duplicate_rows_long_texts_and_conflicting_columns(spark):
    texts = ["Ad\nkept", "Ad\nown", "Ad\nown", "other\nAd", "Ad\nx\n" * 100_000]
    docs = documents(spark, texts, ids=[1, 2, 2, 2, None], sources=list("abbbc"))
    docs = with_conflicting_columns(
        docs, "document", "positions", "lines", "line_hash", "site", "n_removed"
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2, keep_first=True)
    assert cleaned_df.columns == docs.columns
    expected = [
        (1, "Ad\nkept", 0),
        (2, "own", 1),
        (2, "own", 1),
        (2, "other", 1),
        (None, "x\n" * 100_000, 100_000),
    ]
    assert_rows_equal(
        cleaned_df.where("lines = 'mine'").select("doc_id", "text", "n_removed"),
        expected,
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_skew_join_includes_non_hot_keys(spark):
    df = spark.createDataFrame([(key,) for key in "aaabbcd"], "key string")
    lookup_df = df.groupBy("key").count().where("key <> 'd'")
    assert_rows_equal(
        skew_join(df, lookup_df, "key", "count", hot_keys=3),
        [("a", 3)] * 3 + [("b", 2)] * 2 + [("c", 1)],
    )


def test_matches_reference_sql(spark, small_study, tmp_path):
    edge_case_df = documents(
        spark,
        EDGE_CASE_TEXTS * 6,
        ids=range(-66, 0),
        sources=[*"abcde", None] * len(EDGE_CASE_TEXTS),
    )
    edge_case_df.union(
        spark.read.parquet(f"{small_study}/documents.parquet")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_named_query(
        run_boilerplate_removal(spark, str(tmp_path)),
        str(tmp_path),
        "boilerplate_removal",
    )
