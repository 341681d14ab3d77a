"""Language identification using one interpolated Kneser-Ney character model per language.

Spark counts and smooths the n-grams of a bounded sample of labelled documents. Each text is assigned
the language with the lowest cross-entropy, in bits per character. It is rejected if that value is
far above those of the language's holdout texts, as happens for gibberish or an unseen language.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.llm.arrays import struct_array
from ticscope.llm.character_models import (
    NgramTable,
    compute_cross_entropies,
    iter_distinct_ngrams,
    folding_table,
    hash_ngrams,
)
from ticscope.llm.corpus import (
    in_fold,
    read_corpus_table,
    unique_column_name,
    sanitized_text,
)
from ticscope.llm.tasks import (
    map_text_batches,
    cache_per_worker,
    make_text_udf,
    iter_text_slices,
)
from ticscope.session import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"

CALIBRATE_EVERY = 5
CALIBRATION_TEXTS = 500
MIN_CALIBRATION_TEXTS = 10
# At this text length, sampling noise and topic contribute about equally to the variance in cross-entropy.
LENGTH_SCALE_CHARS = 1000
_MAD_TO_STDDEV = 1.4826
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, characters long, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, with its median cross-entropy (``usual``) and rejection tolerance (``spread``)."""

    order: int
    languages: list[str]
    tables: list[NgramTable]
    usual: np.ndarray
    spread: np.ndarray
    min_excess_bits: float


def _length_factor(char_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + LENGTH_SCALE_CHARS / np.maximum(char_counts, 1))


def _sample_by_language(
    labelled: DataFrame, chars_per_language: int, calibration_texts: int = 0
) -> DataFrame:
    """Sample each language's distinct texts in hash order, up to and including the one that fills its character budget.

    Every fifth text is marked ``held_back``, up to ``calibration_texts``. Holdout texts neither count
    towards the budget nor are limited by it. Sampling runs on hashes, so only selected texts are shuffled.
    """
    eligible = labelled.where(
        F.col("lang").isNotNull() & sanitized_text().rlike(LETTER)
    )
    eligible = eligible.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    eligible = eligible.withColumn("lot", F.xxhash64("text"))
    text_hashes = materialize(
        eligible.select("lang", "lot", F.length("text").alias("size")).distinct()
    )
    normalized_hash = F.col("lot") / 2.0**64 + 0.5
    required_rate = F.greatest(
        chars_per_language / F.sum("size"),
        CALIBRATE_EVERY * calibration_texts / F.count("*"),
    )
    sampling_rates = text_hashes.groupBy("lang").agg(
        F.greatest(2 * required_rate, F.min(normalized_hash)).alias("ample")
    )
    candidates = text_hashes.join(F.broadcast(sampling_rates), "lang").where(
        normalized_hash <= F.col("ample")
    )

    lang_window = Window.partitionBy("lang").orderBy("lot", "size")
    row_num = F.row_number().over(lang_window)
    is_holdout = (row_num % CALIBRATE_EVERY == 0) & (
        row_num <= CALIBRATE_EVERY * calibration_texts
    )
    training_chars = F.when(F.col("held_back"), 0).otherwise(F.col("size"))
    running_totals = candidates.withColumn("held_back", is_holdout).withColumn(
        "before", F.sum(training_chars).over(lang_window) - training_chars
    )
    sampled_hashes = running_totals.where(
        F.col("held_back") | (F.col("before") < chars_per_language)
    )
    texts = eligible.join(F.broadcast(sampled_hashes), ["lang", "lot"])
    return texts.select("lang", "text", "held_back").distinct()


def count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count the character n-grams of the folded texts, returning ``lang``, ``gram`` and ``count``."""
    get_folding_table = cache_per_worker(
        labelled.sparkSession, np.asarray, folding_table()
    )

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in iter_text_slices(texts):
                    for ngrams, inverse_idx, _ in iter_distinct_ngrams(
                        texts[row_slice], get_folding_table(), order
                    ):
                        ngram_strings = (
                            np.ascontiguousarray(ngrams).view(f"U{order}").ravel()
                        )
                        columns = {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngram_strings,
                            "count": np.bincount(inverse_idx),
                        }
                        yield pa.record_batch(columns)

    partial_counts = map_text_batches(
        labelled.select("lang", "text"),
        count_batch_ngrams,
        "lang string, gram string, count long",
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def kneser_ney(counts: DataFrame, order: int, discount: float) -> DataFrame:
    """Return the n-grams of every order with their ``discounted`` probability and context backoff weight (``leftover``).

    Lower orders use continuation counts: the number of distinct characters seen before the n-gram.
    """
    suffixes = F.array(
        *(F.right("gram", F.lit(size)) for size in range(2, order + 1))
    ).cast("array<string>")
    left_extensions = counts.select(
        "lang", F.explode(suffixes).alias("longer")
    ).distinct()
    continuation_counts = left_extensions.groupBy(
        "lang", F.substr("longer", F.lit(2)).alias("gram")
    ).count()
    context_window = Window.partitionBy("lang", F.left("gram", F.length("gram") - 1))
    context_total = F.sum("count").over(context_window)
    return counts.unionByName(continuation_counts).select(
        "lang",
        "gram",
        ((F.col("count") - discount) / context_total).alias("discounted"),
        (discount * F.count("*").over(context_window) / context_total).alias(
            "leftover"
        ),
    )


def _build_ngram_table(smoothed: pa.Table, order: int) -> NgramTable:
    padded = "".join(ngram.rjust(order, "\0") for ngram in smoothed["gram"].to_pylist())
    ngrams = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, order)
    keys, inverse_idx = np.unique(
        np.concatenate([hash_ngrams(ngrams), hash_ngrams(ngrams[:, :-1])]),
        return_inverse=True,
    )
    discounted_probs = np.zeros(len(keys))
    backoff_weights = np.ones(len(keys))
    discounted_probs[inverse_idx[: len(ngrams)]] = smoothed["discounted"].to_numpy()
    backoff_weights[inverse_idx[len(ngrams) :]] = smoothed["leftover"].to_numpy()
    return keys, discounted_probs, backoff_weights


def _fit_uncalibrated(
    training: DataFrame, order: int, discount: float
) -> LanguageModels:
    """Fit the language models without calibrating their rejection thresholds."""
    smoothed = kneser_ney(
        materialize(count_ngrams(training, order)), order, discount
    ).toArrow()
    languages = sorted(smoothed["lang"].unique().to_pylist())
    tables = [
        _build_ngram_table(smoothed.filter(pc.field("lang") == lang), order)
        for lang in languages
    ]
    return LanguageModels(
        order,
        languages,
        tables,
        np.zeros(len(languages)),
        np.full(len(languages), np.inf),
        0.0,
    )


def _score_holdout(holdout: DataFrame, models: LanguageModels) -> pd.DataFrame:
    """Return the predictions for holdout texts that are classified correctly and not rejected."""
    predictions = holdout.select(
        "lang", _prediction_column(holdout.sparkSession, models).alias("verdict")
    )
    return (
        predictions.where("lang = verdict.lang_pred AND NOT verdict.rejected")
        .select("verdict.*")
        .toPandas()
    )


def _score_holdout_suffixes(
    training: DataFrame, order: int, discount: float
) -> pd.DataFrame:
    """Score the last fifth of each text with models trained only on the first four fifths."""
    split_pos = F.length("text") - F.ceil(F.length("text") / CALIBRATE_EVERY).cast(
        "int"
    )
    prefixes = training.withColumn("text", F.left("text", split_pos)).where(
        F.col("text").rlike(LETTER)
    )
    return _score_holdout(
        training.withColumn("text", F.substr("text", split_pos + 1)),
        _fit_uncalibrated(prefixes, order, discount),
    )


def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    discount: float = 0.75,
    chars_per_language: int = 2_000_000,
    num_stddevs: float = 6.0,
    min_excess_bits: float = 1.0,
) -> LanguageModels:
    """Fit and calibrate language models on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Whole, distinct texts are sampled until each language reaches ``chars_per_language``, which
    bounds the model size. Outside that budget, every fifth text of a language, up to
    ``CALIBRATION_TEXTS``, is held out to calibrate rejection: a text may exceed the median holdout
    cross-entropy by ``num_stddevs`` length-adjusted robust standard deviations or by
    ``min_excess_bits``, whichever is greater.

    A language with too few holdout texts uses the spread pooled across all languages, and suffixes
    of its training texts help to estimate its median. If no holdout text or suffix of any language
    can be scored, a warning says that no text containing a letter will be rejected.
    """
    sample = _sample_by_language(labelled, chars_per_language, CALIBRATION_TEXTS)
    sample = materialize(
        sample.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )
    training = sample.where("NOT held_back")
    models = replace(
        _fit_uncalibrated(training, order, discount), min_excess_bits=min_excess_bits
    )

    holdout_scores = _score_holdout(sample.where("held_back"), models)
    low_resource_langs = [
        lang
        for lang in models.languages
        if (holdout_scores["lang_pred"] == lang).sum() < MIN_CALIBRATION_TEXTS
    ]
    if low_resource_langs:
        suffix_scores = _score_holdout_suffixes(
            training.where(F.col("lang").isin(low_resource_langs)), order, discount
        )
        holdout_scores = pd.concat([holdout_scores, suffix_scores], ignore_index=True)
    if holdout_scores.empty:
        if models.languages:
            warnings.warn(
                "Too little text to calibrate on: no text with a letter will be rejected.",
                stacklevel=2,
            )
        return models

    cross_entropies = holdout_scores["cross_entropy"]
    langs = holdout_scores["lang_pred"]
    medians = (
        cross_entropies.groupby(langs)
        .median()
        .reindex(models.languages, fill_value=cross_entropies.median())
    )
    abs_deviation = (cross_entropies - langs.map(medians)).abs() / _length_factor(
        holdout_scores["characters"]
    )
    # Exclude zero deviations: a text at its language's median carries no information about the spread.
    pooled_mad = (
        abs_deviation[abs_deviation > 0].median() if abs_deviation.any() else 0.0
    )
    mad_by_lang = (
        abs_deviation.groupby(langs).median().drop(low_resource_langs, errors="ignore")
    )
    spread = (
        num_stddevs
        * _MAD_TO_STDDEV
        * mad_by_lang.reindex(models.languages, fill_value=pooled_mad)
    )
    return replace(models, usual=medians.to_numpy(), spread=spread.to_numpy())


def _predict_batch(
    texts: pa.Array, models: LanguageModels, folding: np.ndarray
) -> pa.StructArray:
    cross_entropies, char_counts = compute_cross_entropies(
        texts, models.tables, folding, models.order
    )
    is_scorable = pc.match_substring_regex(texts, LETTER).to_numpy(
        zero_copy_only=False
    ) & bool(models.languages)
    lang_idx = np.full(len(texts), len(models.languages))
    score = np.zeros(len(texts))
    pred_entropy = np.zeros(len(texts))
    rejected = ~is_scorable
    if is_scorable.any():
        cross_entropies = cross_entropies[is_scorable]
        lengths = char_counts[is_scorable]
        best_idx = cross_entropies.argmin(axis=1)
        min_entropy = cross_entropies.min(axis=1)
        tolerance = np.maximum(
            models.min_excess_bits, models.spread[best_idx] * _length_factor(lengths)
        )
        lang_idx[is_scorable], pred_entropy[is_scorable], rejected[is_scorable] = (
            best_idx,
            min_entropy,
            min_entropy > models.usual[best_idx] + tolerance,
        )
        # Adjacent characters are not independent, so scale the log-odds by only the square root of the length.
        score[is_scorable] = 1 / np.exp2(
            (min_entropy[:, None] - cross_entropies) * np.sqrt(lengths)[:, None]
        ).sum(axis=1)
    return struct_array(
        lang_pred=pa.array([*models.languages, UNDETERMINED]).take(lang_idx),
        score=score,
        cross_entropy=pa.array(pred_entropy, mask=~is_scorable),
        characters=char_counts,
        rejected=rejected,
    )


def _prediction_column(spark: SparkSession, models: LanguageModels) -> Column:
    get_model_state = cache_per_worker(
        spark,
        lambda fields, table: (LanguageModels(**fields), table),
        vars(models),
        folding_table(),
    )
    return make_text_udf(
        spark,
        lambda texts: _predict_batch(texts, *get_model_state()),
        _PREDICTION_SCHEMA,
    )(sanitized_text())


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, overwriting existing columns with those names.

    Each row, including duplicates, is classified independently on its full text. ``score``, from 0
    to 1, is the confidence in the predicted language relative to the others; ties are broken
    alphabetically. A rejected text still gets its closest language. If a text is null or has no
    letters, or ``models`` has no languages, it gets ``und``, score 0 and null cross-entropy, and is rejected.
    """
    prediction_col = unique_column_name(docs, "verdict")
    output_cols = {
        name: F.col(prediction_col)[name]
        for name in ("lang_pred", "score", "cross_entropy", "rejected")
    }
    return (
        docs.withColumn(prediction_col, _prediction_column(docs.sparkSession, models))
        .withColumns(output_cols)
        .drop(prediction_col)
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the columns unchanged."""
    prediction_col = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(prediction_col, _prediction_column(docs.sparkSession, models))
        .where(~F.col(prediction_col).rejected)
        .drop(prediction_col)
    )


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, folder).withColumn("held_out", in_fold(2, 4))
    predictions = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )
