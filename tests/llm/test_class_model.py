import math
import zlib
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
from ticscope.llm import word_classes
from ticscope.llm.class_model import (
    SMOOTHING_PSEUDOCOUNT,
    END_TOKEN,
    fit_class_model,
    run_class_model_scores,
    score_texts,
)
from ticscope.llm.word_classes import (
    count_class_bigrams,
    fit_exchange_clustering,
    log_likelihood,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 60, ("en", "de")[seed % 2]) for seed in range(40)),
]


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


@pytest.fixture(scope="module")
def model(spark):
    return fit_class_model(
        documents(spark, TRAINING_TEXTS),
        n_classes=5,
        n_words=25,
        seed_words=10,
        n_endings=10,
    )


def test_exchange_clustering_groups_words_with_same_context():
    labels = np.array([0, 1, 1, 1, 2, 2, 2, 3, 3, 3])
    bigrams = ((labels[:, None] + 1) % 4 == labels) * np.random.default_rng(0).integers(
        5, 20, (10, 10)
    ).astype(float)
    classes = fit_exchange_clustering(bigrams, 4)
    assert np.array_equal(classes[:, None] == classes, labels[:, None] == labels)


def test_exchange_clustering_converges_to_local_optimum(monkeypatch):
    monkeypatch.setattr(word_classes, "MIN_GAIN", 0.0)
    bigrams = np.random.default_rng(1).poisson(0.7, (25, 25)).astype(float) ** 3
    classes = fit_exchange_clustering(bigrams, 5)
    fitted_log_likelihood = log_likelihood(count_class_bigrams(bigrams, classes, 5))
    for word_id in range(1, 25):
        for target_class in range(1, 5):
            candidate_classes = np.where(
                np.arange(25) == word_id, target_class, classes
            )
            assert (
                log_likelihood(count_class_bigrams(bigrams, candidate_classes, 5))
                <= fitted_log_likelihood + 1e-6
            )


def test_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{stem}{i}ing" for i in range(4)] for stem in ("noun", "verb"))
    docs = documents(
        spark,
        [
            f"the {noun} is {verb}"
            for noun in ["cat"] * 8 + nouns
            for verb in ["out"] * 8 + verbs
        ],
    )
    words = pa.array([word.encode() for word in ["cat", *nouns, "out", *verbs]])
    model = fit_class_model(docs, n_classes=5, seed_words=4)
    classes = model.classes[model.units.of(words)].tolist()
    assert classes == [classes[0]] * 5 + [classes[5]] * 5 and classes[0] != classes[5]


def test_probabilities_sum_to_one(model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    seen = model.classes[model.units.of(pa.array(list(counts)))]
    unseen = model.classes[len(model.units.words) :]
    emission_totals = np.bincount(
        [*seen, *unseen],
        np.array([*counts.values(), *unseen * 0]) + SMOOTHING_PSEUDOCOUNT,
    )
    assert emission_totals == pytest.approx(model.class_masses)
    assert model.transitions.sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("broadcast_words", [3, 10_000])
def test_scores_match_reference_for_any_broadcast_size(spark, model, broadcast_words):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )

    def reference_score(text):
        tokens = reference_tokenize(text)
        log_prob = 0.0
        prev_class = 0
        for token, token_class in zip(
            tokens, model.classes[model.units.of(pa.array(tokens))]
        ):
            emission = (counts[token] + SMOOTHING_PSEUDOCOUNT) / model.class_masses[
                token_class
            ]
            log_prob = log_prob + math.log10(
                model.transitions[prev_class, token_class] * emission
            )
            prev_class = token_class
        return log_prob

    texts = [*EDGE_CASE_TEXTS, generate_text(77, 50), generate_text(78, 9, "ru")]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)),
        "row",
        "part",
        "score",
        "token",
    )
    scores = sorted(
        row.score for row in score_texts(docs, model, broadcast_words).collect()
    )
    assert scores == pytest.approx(sorted(map(reference_score, texts)))


def test_counts_and_base_scores_are_exact(spark, tmp_path):
    texts = [*TRAINING_TEXTS, "w" * 100, "w" * 100, f"{generate_text(5, 3000)} " * 300]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(run_class_model_scores(spark, str(tmp_path)))
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in reference_tokenize(text)]
        assert rows_by_id[doc_id][:5] == (
            doc_id,
            held_out[doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert rows_by_id[doc_id].base_score == pytest.approx(
            np.log10((np.array(token_counts) + 0.1) / smoothed_total).sum(), rel=1e-10
        )


def test_handles_empty_training_set(spark):
    model = fit_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(documents(spark, ["new words"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(spark, small_study):
    held_out_df = run_class_model_scores(spark, small_study).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )
