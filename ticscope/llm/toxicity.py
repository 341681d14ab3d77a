"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no negative examples.

Exact and near duplicates count as one text, since a duplicate adds no evidence. Spark selects the
words and stems that are significantly more frequent in the confirmed toxic texts. A linear
classifier on term presence is then trained with the non-negative PU risk of Kiryo et al. (2017),
and scores the corpus in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.arrays import (
    list_array,
    offsets_to_row_indices,
    row_sums,
    unpack_lists,
)
from ticscope.llm.corpus import in_fold, read_corpus_table, sanitized_text
from ticscope.llm.similarity_join import jaccard_join
from ticscope.llm.tasks import map_text_batches, make_text_udf, iter_text_slices
from ticscope.llm.words import NOT_ALPHANUMERIC, split_words
from ticscope.session import materialize

STEM_LENGTHS = (4, 6, 8)
PROMINENT_SHARE = 0.004
# Critical value of the likelihood-ratio statistic at p = 0.01.
MIN_CHI_SQUARED = 6.63
# Minimum toxic fraction among the texts containing a term, estimated using the prior.
MIN_PURITY = 0.6
# L2 regularisation strength, in units of misclassified confirmed texts.
L2_PENALTY = 0.1
TRAINING_STEPS = 300
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model: a text's log-odds are ``bias`` plus the ``weights`` of the ``terms`` it contains.

    A term is a word, or a stem ending in ``*``. A ``+`` suffix requires it to be prominent in the
    text: it must occur more than once and make up at least ``PROMINENT_SHARE`` of the words.
    """

    terms: list[str]
    weights: np.ndarray
    bias: float


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _extract_terms(
    texts: pa.Array, vocabulary: list[str] | None = None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the terms and each text's distinct term indices, restricted to ``vocabulary`` if given."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy()
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(unique_words, 0, size), "*", ""
        )
        for size in STEM_LENGTHS
    ]
    forms = pa.concat_arrays([unique_words, *stems])
    base_terms = (
        forms
        if vocabulary is None
        else pc.utf8_rtrim(pa.array(vocabulary, pa.string()), "+")
    ).unique()
    term_ids = (
        pc.index_in(forms, base_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(stems), len(unique_words))
    )
    matches = np.flatnonzero((term_ids.max(axis=0) >= 0)[word_ids])
    matched_ids = term_ids[:, word_ids[matches]]

    # Each pair packs the text index into the upper 32 bits and the term index into the lower 32.
    pairs, counts = np.unique(
        (offsets_to_row_indices(words.offsets)[matches] << 32 | matched_ids)[
            matched_ids >= 0
        ],
        return_counts=True,
    )
    is_prominent = (
        counts >= np.maximum(2, PROMINENT_SHARE * np.diff(words.offsets))[pairs >> 32]
    )
    pairs = np.sort(np.append(pairs, pairs[is_prominent] + len(base_terms)))
    all_terms = pa.concat_arrays(
        [base_terms, pc.binary_join_element_wise(base_terms, "+", "")]
    )
    terms = all_terms if vocabulary is None else pa.array(vocabulary, pa.string())
    term_ids = (
        pc.index_in(all_terms, terms).fill_null(-1).to_numpy()[pairs.astype(np.int32)]
    )
    offsets = np.searchsorted(pairs[term_ids >= 0] >> 32, np.arange(len(texts) + 1))
    return terms, list_array(offsets, term_ids[term_ids >= 0])


def cluster_duplicates(docs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id`` shared with its exact and near duplicates."""
    return materialize(jaccard_join(docs).select("doc_id", "class_id"))


def estimate_prior(labels: DataFrame, classes: DataFrame) -> float:
    """Return the smoothed fraction of ``toxic`` labels, first averaging within each ``cluster_duplicates`` cluster."""
    by_class = (
        labels.select("doc_id", "toxic").join(classes, "doc_id").groupBy("class_id")
    )
    shares = by_class.agg(F.avg((F.col("toxic") == 1).cast("int")).alias("share"))
    n_toxic, n_labelled = shares.agg(
        F.zeroifnull(F.sum(F.col("share").cast("decimal(10, 9)"))), F.count("share")
    ).first()
    return (float(n_toxic) + 0.5) / (n_labelled + 5)


def _sample_training_data(
    docs: DataFrame,
    confirmed: DataFrame,
    classes: DataFrame,
    max_confirmed: int,
    max_unlabelled: int,
) -> DataFrame:
    """Return ``confirmed`` and ``text`` for two independent samples, each with at most one text per cluster.

    Ids are sampled first to avoid shuffling unsampled texts.
    """

    def sample_ids(members: DataFrame, is_confirmed: bool, size: int) -> DataFrame:
        (n_clusters,) = members.agg(F.approx_count_distinct("class_id")).first()
        representatives = members.groupBy("class_id").agg(
            F.min_by("doc_id", F.xxhash64("doc_id")).alias("doc_id")
        )
        sample_hash = F.xxhash64("doc_id", "confirmed")
        # Filter out ids whose hash is far above the sampling cutoff, so they are not shuffled.
        is_candidate = (sample_hash / 2.0**64 + 0.5) * n_clusters <= 2 * size + 100
        ids = (
            representatives.select("doc_id", F.lit(is_confirmed).alias("confirmed"))
            .where(is_candidate)
            .distinct()
        )
        return ids.orderBy(sample_hash, "doc_id").limit(size)

    # A near duplicate may lack the toxic words, so only a confirmed member can represent a confirmed cluster.
    confirmed_members = classes.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    sampled_ids = sample_ids(confirmed_members, True, max_confirmed).unionByName(
        sample_ids(classes, False, max_unlabelled)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return texts.groupBy("doc_id", "confirmed").agg(F.max("text").alias("text"))


def _select_informative_terms(
    sample: DataFrame, n_confirmed: int, n_unlabelled: int, prior: float
) -> list[str]:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                terms, doc_terms = _extract_terms(batch["text"][rows])
                term_ids, offsets = unpack_lists(doc_terms)
                is_confirmed = batch["confirmed"][rows].to_numpy(zero_copy_only=False)[
                    offsets_to_row_indices(offsets)
                ]
                counts = [
                    np.bincount(term_ids[mask], minlength=len(terms))
                    for mask in (is_confirmed, ~is_confirmed)
                ]
                yield pa.record_batch(
                    [terms, *counts], ["term", "confirmed", "unlabelled"]
                ).filter(sum(counts) > 0)

    confirmed = F.col("confirmed")
    unlabelled = F.col("unlabelled")
    pooled_rate = (confirmed + unlabelled) / (n_confirmed + n_unlabelled)

    def g_test_term(observed: Column, n_texts: int) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (pooled_rate * n_texts))
        ).otherwise(0.0)

    counts = (
        map_text_batches(
            sample,
            count_doc_frequencies,
            "term string, confirmed long, unlabelled long",
        )
        .groupBy("term")
        .agg(F.sum(confirmed).alias("confirmed"), F.sum(unlabelled).alias("unlabelled"))
        .withColumn(
            "evidence",
            g_test_term(confirmed, n_confirmed) + g_test_term(unlabelled, n_unlabelled),
        )
    )
    meets_min_purity = (
        prior * confirmed / n_confirmed >= MIN_PURITY * unlabelled / n_unlabelled
    )
    informative_terms = counts.where(
        meets_min_purity & (F.col("evidence") >= MIN_CHI_SQUARED)
    )
    return sorted(informative_terms.select("term").toArrow()["term"].to_pylist())


def risk_gradient(
    margins: np.ndarray, confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each margin, under the sigmoid loss.

    The false positive risk is estimated from the unlabelled texts, minus the contribution of
    the ``prior`` fraction that is toxic. Only overfitting can make that estimate negative,
    so it is clamped at zero and contributes no gradient below it.
    """
    p_toxic = _sigmoid(margins)
    false_neg_weights = confirmed * (prior / confirmed.sum())
    false_pos_weights = ~confirmed / (~confirmed).sum() - false_neg_weights
    return (
        (false_pos_weights * (false_pos_weights @ p_toxic >= 0) - false_neg_weights)
        * p_toxic
        * (1 - p_toxic)
    )


def _train_model(
    doc_terms: pa.ListArray, confirmed: np.ndarray, terms: list[str], prior: float
) -> ToxicityModel:
    """Train with full-batch Adam, an L2 penalty and non-negative weights. The last parameter is the bias."""
    term_ids, offsets = unpack_lists(doc_terms)
    row_ids = offsets_to_row_indices(offsets)
    penalty = L2_PENALTY * prior / confirmed.sum()
    parameters = np.append(np.full(len(terms), 0.5), np.log(prior / (1 - prior)))
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        margin_grad = risk_gradient(
            parameters[-1] + row_sums(parameters[term_ids], offsets), confirmed, prior
        )
        gradient = np.append(
            np.bincount(term_ids, margin_grad[row_ids], len(terms))
            + penalty * parameters[:-1],
            margin_grad.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        parameters -= (
            LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    nonzero_ids = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        [terms[term_id] for term_id in nonzero_ids],
        parameters[nonzero_ids],
        float(parameters[-1]),
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    *,
    classes: DataFrame | None = None,
) -> ToxicityModel:
    """Fit a model on ``docs``, using those with a ``doc_id`` in ``confirmed`` as the toxic examples.

    Exact and near duplicates count as one text; pass ``classes`` to reuse an existing result of
    ``cluster_duplicates(docs)``. ``prior`` is the fraction of toxic texts after deduplication.
    Training samples at most ``max_confirmed`` confirmed texts and ``max_unlabelled`` texts of any
    label, without truncation, and uses every informative term in them. Null ids are ignored and
    duplicate ids count once. With no confirmed texts or no informative terms, every score is the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    classes = cluster_duplicates(docs) if classes is None else classes
    sample = materialize(
        _sample_training_data(docs, confirmed, classes, max_confirmed, max_unlabelled)
    )
    sizes = dict(sample.groupBy("confirmed").count().collect())
    terms = (
        _select_informative_terms(sample, sizes[True], sizes[False], prior)
        if len(sizes) == 2
        else []
    )
    if not terms:
        return ToxicityModel([], np.zeros(0), float(np.log(prior / (1 - prior))))
    term_ids_udf = make_text_udf(
        docs.sparkSession, lambda texts: _extract_terms(texts, terms)[1], "array<int>"
    )
    features = sample.select(
        "confirmed", "doc_id", term_ids_udf("text").alias("present")
    ).toArrow()
    features = features.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
    return _train_model(
        features["present"].combine_chunks(),
        features["confirmed"].to_numpy(),
        terms,
        prior,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Each score depends only on the row's full text, so identical texts get identical scores. A null
    or empty text scores the same as one with no informative terms.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        term_ids, offsets = unpack_lists(_extract_terms(texts, model.terms)[1])
        return pa.array(
            _sigmoid(model.bias + row_sums(model.weights[term_ids], offsets))
        )

    scored = docs.withColumn(
        "score",
        make_text_udf(docs.sparkSession, score_batch, "double")(sanitized_text()),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the toxic labels of three quarters of the documents, and score every document.

    Non-toxic labels are used only to estimate the prior.
    """
    docs = read_corpus_table(spark, folder).withColumn("held_out", in_fold(2, 4))
    labels = read_corpus_table(spark, folder, "labels").where(~in_fold(2, 4))
    train_docs = docs.where("NOT held_out")
    classes = cluster_duplicates(train_docs)
    model = fit_toxicity(
        train_docs,
        labels.where("toxic = 1"),
        estimate_prior(labels, classes),
        classes=classes,
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )
