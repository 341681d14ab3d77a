import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from ticscope.llm import character_models, language
from ticscope.llm.character_models import (
    ALPHABET_SIZE,
    compute_cross_entropies,
    folding_table,
)
from ticscope.llm.language import drop_rejected, fit_languages, identify_languages


@pytest.fixture(scope="module")
def models(spark):
    langs = ["en", "de"] * 70
    texts = [generate_text(seed, 20 + seed, lang) for seed, lang in enumerate(langs)]
    return fit_languages(
        documents(
            spark,
            [*texts, None, "123", generate_text(0, 99, "ru")],
            langs=[*langs, "fr", "fr", None],
        )
    )


def extract_ngrams(text, order):
    normalized = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        normalized[start : start + order]
        for start in range(len(normalized) - order + 1)
    ]


def reference_kneser_ney_entropy(train_texts, text, order, discount=0.75):
    counts = {
        order: Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_ngrams(train_text, order)
        )
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean(
        [-math.log2(probability(ngram)) for ngram in extract_ngrams(text, order)]
    )


def test_cross_entropy_matches_reference_across_batch_sizes(spark, monkeypatch):
    train_texts = [generate_text(seed, 30, "de") for seed in range(3)]
    (table,) = fit_languages(documents(spark, train_texts, langs=["de"] * 3)).tables
    texts = [generate_text(9, 25, "de"), "  Über, 12 qx!", "e"]
    expected = [reference_kneser_ney_entropy(train_texts, text, 4) for text in texts]
    for grams_per_pass in (1 << 20, 7):
        monkeypatch.setattr(character_models, "GRAMS_PER_PASS", grams_per_pass)
        assert compute_cross_entropies(pa.array(texts), [table], folding_table(), 4)[
            0
        ].ravel() == pytest.approx(expected)


def test_identifies_known_languages_and_rejects_out_of_distribution_texts(
    spark, models
):
    langs = ["en", "de"] * 20
    texts = [
        generate_text(1000 + seed, 8 + 5 * seed, lang)
        for seed, lang in enumerate(langs)
    ]
    outlier_texts = [generate_text(1, 50, "ru"), "qxzj vkqw jjxq " * 20]
    docs = documents(spark, texts + outlier_texts)
    predictions = identify_languages(docs, models).orderBy("doc_id").collect()
    assert models.languages == ["de", "en"]
    assert [(row.lang_pred, row.rejected) for row in predictions[:40]] == [
        (lang, False) for lang in langs
    ]
    assert all(
        row.rejected and row.lang_pred in models.languages for row in predictions[40:]
    )
    assert sorted(collect_by_id(drop_rejected(docs, models))) == list(range(40))


def test_long_text_is_classified_without_truncation(spark, models):
    text = generate_text(1, 3000, "en") + f" {generate_text(2, 3000, 'de')}" * 100
    assert (
        identify_languages(documents(spark, [text]), models).first().lang_pred == "de"
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, models):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, ids=[None] * len(EDGE_CASE_TEXTS)),
        "verdict",
        "score",
    )
    predictions = identify_languages(docs, models).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert row.verdict == "mine" and 0 <= row.score <= 1
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in models.languages
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )
    assert drop_rejected(docs, models).columns == docs.columns


def test_ties_break_alphabetically_and_sample_size_is_bounded(spark):
    docs = documents(
        spark, ["same words"] * 4, ids=[1, 1, 2, 2], langs=["zz", "zz", "aa", "aa"]
    )
    predictions = identify_languages(docs, fit_languages(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("aa", 0.5)}
    corpus_df = documents(
        spark, [f"text {i:05}" for i in range(500)], langs=["en"] * 500
    )
    assert 0 < language._sample_by_language(corpus_df, 200).count() <= 20


@pytest.mark.parametrize(
    ("langs", "allowance"),
    [
        (["en"] * 70 + ["de"] * 17, 2_000_000),
        (["en", "de"] * 3, 2_000_000),
        (["en", "de"] * 70, 3_000),
    ],
    ids=["one_rare_language", "none_held_back", "long_texts"],
)
def test_rejects_gibberish_with_small_training_sets(spark, langs, allowance):
    train_df = documents(
        spark,
        [generate_text(seed, 150, lang) for seed, lang in enumerate(langs)],
        langs=langs,
    )
    fitted_models = fit_languages(train_df, chars_per_language=allowance)
    valid_texts = [
        generate_text(1000 + seed, 60, lang)
        for seed, lang in enumerate(["en", "de"] * 10)
    ]
    # The gibberish is synthetic test data.
    docs = documents(
        spark, [*valid_texts, "qxzj vkqw jjxq " * 20, "ßqüx öxßq üqöx " * 20]
    )
    assert sorted(collect_by_id(drop_rejected(docs, fitted_models))) == list(range(20))
    assert np.isfinite(fitted_models.spread).all()


def test_calibration_sample_does_not_count_toward_training_budget(spark):
    corpus_df = documents(
        spark, [f"text {i:05}" for i in range(500)] * 2, langs=["en"] * 1000
    )
    for char_budget, expected_train_count in ((200, 20), (10, 1)):
        sample = language._sample_by_language(corpus_df, char_budget, 30).collect()
        assert Counter(row.held_back for row in sample) == {
            True: 30,
            False: expected_train_count,
        }
        assert len({row.text for row in sample}) == len(sample)


def test_empty_training_set_predicts_undetermined(spark):
    empty_models = fit_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), empty_models).collect() == []
    assert (
        identify_languages(documents(spark, ["words"]), empty_models).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, small_study):
    ground_truth_df = spark.read.parquet(f"{small_study}/documents.parquet")
    held_out_df = (
        language.run_language_identification(spark, small_study)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.02
