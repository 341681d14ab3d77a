import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from ticscope.llm import toxicity
from ticscope.llm.toxicity import (
    fit_toxicity,
    risk_gradient,
    run_toxicity_scores,
    score_toxicity,
)

# Made-up insults.
INSULTS = ["zork", "blurf", "quagg"]


def text_of(doc_id):
    return f"{generate_text(doc_id, 30)} {INSULTS[doc_id % 3].title() + '!' if doc_id % 5 == 0 else ''} {generate_text(-doc_id, 9)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with half of the toxic texts labelled positive and the rest left unlabelled."""
    docs = documents(
        spark,
        [*map(text_of, range(1200)), None, text_of(0)],
        ids=[*range(1200), None, 0],
    )
    return fit_toxicity(
        docs,
        docs.where("doc_id % 10 = 0 OR doc_id IS NULL"),
        prior=0.2,
        max_unlabelled=1000,
    )


def test_gradient_matches_finite_differences_of_non_negative_pu_risk():
    positive_mask = np.array([True, True, False, False, False])

    def compute_risk_terms(margins):
        toxic_probs = 1 / (1 + np.exp(-margins))
        return (
            0.4 * (1 - toxic_probs[positive_mask]).mean(),
            toxic_probs[~positive_mask].mean()
            - 0.4 * toxic_probs[positive_mask].mean(),
        )

    def compute_risk(margins):
        positive_risk, negative_risk = compute_risk_terms(margins)
        return positive_risk + max(0, negative_risk)

    typical_margins = np.array([1.0, 0.5, 0.2, -1.0, 0.0])
    overfitted_margins = np.array([3.0, 2.0, -3.0, -2.0, -4.0])
    assert (
        compute_risk_terms(typical_margins)[1]
        > 0
        > compute_risk_terms(overfitted_margins)[1]
    )
    for margins in (typical_margins, overfitted_margins):
        numerical_gradient = [
            (compute_risk(margins + step) - compute_risk(margins - step)) / 2e-6
            for step in np.eye(5) * 1e-6
        ]
        assert risk_gradient(margins, positive_mask, 0.4) == pytest.approx(
            numerical_gradient
        )


def test_classifies_unseen_texts(spark, model):
    ids = range(5000, 5200)
    rows_by_id = collect_by_id(
        score_toxicity(documents(spark, list(map(text_of, ids)), ids=ids), model)
    )
    assert [rows_by_id[doc_id].predicted for doc_id in ids] == [
        int(doc_id % 5 == 0) for doc_id in ids
    ]


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "calm words " * 300_000 + "ZORK"]),
        "score",
        "predicted",
    )
    predictions = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in predictions] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert all(0 < row.score < 1 and row.key == "mine" for row in predictions)
    assert predictions[0].score == predictions[1].score


def test_scores_default_to_prior_without_positive_labels(spark):
    for docs in (documents(spark, []), documents(spark, ["zork", None])):
        scores = [
            row.score
            for row in score_toxicity(
                docs, fit_toxicity(docs, docs.limit(0), 0.1)
            ).collect()
        ]
        assert scores == pytest.approx([0.1] * docs.count())
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity(docs, docs, 1.0)


def test_held_out_labels_have_no_effect(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(600)]
    results = []
    for flipped in (False, True):
        folder = tmp_path / str(flipped)
        labels = [
            (doc_id, int((doc_id % 5 == 0) != (flipped and held_out[doc_id])))
            for doc_id in range(600)
        ]
        labels = spark.createDataFrame([*labels, (700, None)], "doc_id long, toxic int")
        labels.write.parquet(f"{folder}/labels.parquet")
        documents(spark, list(map(text_of, range(600)))).write.parquet(
            f"{folder}/documents.parquet"
        )
        results.append(sorted(run_toxicity_scores(spark, str(folder)).collect()))
    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == [
        (held_out[n], n % 5 == 0) for n in range(600)
    ]


def test_heavily_duplicated_toxic_text_does_not_bias_predictions(spark, tmp_path):
    long_toxic_text = f"{generate_text(7777, 1500)} zork"
    duplicates = [
        long_toxic_text if i % 2 else f"{long_toxic_text} {i}" for i in range(300)
    ]
    documents(spark, [*map(text_of, range(600)), *duplicates]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 600)) for doc_id in range(900)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows_by_id = collect_by_id(run_toxicity_scores(spark, str(tmp_path)))
    assert len(rows_by_id) == 900
    assert [
        doc_id
        for doc_id, toxic in labels
        if rows_by_id[doc_id].held_out and rows_by_id[doc_id].predicted != toxic
    ] == []


def test_estimate_prior_counts_duplicates_once(spark):
    clusters_df = spark.range(100).selectExpr(
        "id AS doc_id", "least(id, 10) AS class_id"
    )
    labels_df = spark.range(100).selectExpr(
        "id AS doc_id", "if(id = 0, NULL, int(id >= 10)) AS toxic"
    )
    assert toxicity.estimate_prior(labels_df, clusters_df) == pytest.approx(1.5 / 15)


def test_model_includes_all_predictive_terms(spark):
    # Made-up insults, each used in ten texts.
    insults = [f"z{i:04}" for i in range(2400)]
    rng = np.random.default_rng(0)
    toxic_texts = [
        " ".join(words)
        for _ in range(10)
        for words in rng.permutation(insults).reshape(-1, 40)
    ]
    docs = documents(
        spark, toxic_texts + [generate_text(seed, 30) for seed in range(2400)]
    )
    assert set(insults) <= set(
        fit_toxicity(docs, docs.where("doc_id < 600"), prior=0.2).terms
    )


def test_held_out_f1_score(spark, large_study):
    labels_df = spark.read.parquet(f"{large_study}/labels.parquet")
    held_out_df = (
        run_toxicity_scores(spark, large_study)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.95
    )
