"""Score texts with a class-based bigram language model, based on Brown et al. (1992).

A word's probability is P(class | previous word's class) * P(word | class). All counts are exact
and cover every training text.

Classes are learned by exchange clustering over *units*. Each frequent word is its own unit; words
too rare to cluster by their own context are grouped by suffix. The most frequent words and the
suffixes are clustered sequentially to seed the classes. Spark then aggregates the neighbour counts
of the remaining frequent words and reassigns those words in parallel.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent tokens are
broadcast, which also removes hot keys from the join that looks up counts for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.llm.arrays import (
    list_array,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    struct_array,
    unpack_lists,
)
from ticscope.llm.corpus import in_fold, read_corpus_table, sanitized_text
from ticscope.llm.tasks import (
    map_text_batches,
    cache_per_worker,
    make_text_udf,
    iter_text_slices,
)
from ticscope.llm.word_classes import count_class_bigrams, fit_exchange_clustering
from ticscope.llm.words import WHITE_SPACE, split_words
from ticscope.session import materialize

END_TOKEN = b""
SMOOTHING_PSEUDOCOUNT = 0.1
SUFFIX_BYTES = 3
# Words below this count are grouped by suffix, unless they are seed words.
MIN_EXCHANGED_COUNT = 5
CHUNK_BYTES = 4 << 20
BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_TOKEN_BYTES = 64


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps tokens to unit ids: ``words`` (end token first), then the suffixes in ``endings``, then a catch-all."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.binary_reverse(
            pc.binary_slice(pc.binary_reverse(tokens), 0, SUFFIX_BYTES)
        )
        suffix_ids = pc.add(
            pc.index_in(suffixes, self.endings).fill_null(len(self.endings)),
            len(self.words),
        )
        return pc.coalesce(pc.index_in(tokens, self.words), suffix_ids).to_numpy()


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model. ``counts`` holds every training ``token`` with its ``count``.

    ``transitions[a, b]`` is the probability of class ``b`` following ``a``. A token's probability
    within its class is ``(count + SMOOTHING_PSEUDOCOUNT) / class_masses[class]``.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the flattened token ids indexing them, and each text's offset into those ids."""
    words = split_words(texts, WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    vocabulary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.binary()), pa.array([END_TOKEN])]
    )
    token_ids = np.insert(
        encoded.indices.to_numpy().astype(np.intp),
        words.offsets[1:],
        len(vocabulary) - 1,
    )
    return vocabulary, token_ids, words.offsets + np.arange(len(words.offsets))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    return (
        _tokenize(batch["text"][rows])
        for batch in batches
        for rows in iter_text_slices(batch["text"], CHUNK_BYTES)
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vocabulary, token_ids, _ in _tokenize_batches(batches):
            yield pa.record_batch(
                {"token": vocabulary, "count": np.bincount(token_ids)}
            )

    return (
        map_text_batches(texts, count, "token binary, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _count_bigrams(
    texts: DataFrame, tokens_to_ids: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Return a ``size`` x ``size`` matrix of bigram counts by mapped id. A text's initial context is the end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for vocabulary, token_ids, _ in _tokenize_batches(batches):
            sequence = tokens_to_ids(vocabulary)[token_ids]
            np.add.at(counts, np.roll(sequence, 1) * size + sequence, 1)
        pairs = np.flatnonzero(counts)
        yield pa.record_batch({"pair": pairs, "count": counts[pairs]})

    partial_counts = map_text_batches(texts, count, "pair long, count long")
    total_counts = (
        partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    )
    bigrams = np.zeros(size * size)
    bigrams[total_counts["pair"].to_numpy()] = total_counts["count"].to_numpy()
    return bigrams.reshape(size, size)


def _exchange_in_parallel(
    texts: DataFrame,
    units: UnitVocabulary,
    classes: np.ndarray,
    bigrams: np.ndarray,
    movable: range,
) -> np.ndarray:
    """Return the assignments after moving each ``movable`` unit to the class that maximizes its context likelihood.

    All units move simultaneously, so class statistics are held fixed. If each unit accounted for
    its own effect on a class, they would all move to the smallest one. A unit's context vector
    holds its successor counts by class, followed by its predecessor counts.
    """
    n_classes, width = len(bigrams), 2 * len(bigrams)
    log_probs = np.log(
        np.hstack(
            [
                _witten_bell(matrix, np.ones(n_classes))
                for matrix in (bigrams, bigrams.T)
            ]
        )
    )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(units) * width, np.int32)
        for vocabulary, token_ids, _ in _tokenize_batches(batches):
            sequence = units.of(vocabulary)[token_ids]
            positions = np.flatnonzero(
                (sequence >= movable.start) & (sequence < movable.stop)
            )
            for context_ids in (
                classes[sequence[positions + 1]],
                n_classes + classes[sequence[positions - 1]],
            ):
                np.add.at(
                    counts, sequence[positions] * width + context_ids, np.int32(1)
                )
        nonzero = np.flatnonzero(counts)
        starts = np.flatnonzero(run_start_mask(nonzero // width))
        lists = (
            list_array(np.append(starts, len(nonzero)), values)
            for values in (nonzero % width, counts[nonzero])
        )
        columns = [
            nonzero[starts] // width,
            *(column.cast(pa.list_(pa.int32())) for column in lists),
        ]
        yield pa.record_batch(columns, ["unit", "places", "counts"])

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros((len(units), width))
        seen = np.zeros(len(units), bool)
        for batch in batches:
            unit_ids, (context_ids, offsets) = batch["unit"].to_numpy(), unpack_lists(
                batch["places"]
            )
            counts = unpack_lists(batch["counts"])[0].astype(float)
            np.add.at(
                contexts.reshape(-1),
                unit_ids[offsets_to_row_indices(offsets)] * width + context_ids,
                counts,
            )
            seen[unit_ids] = True
        seen_ids = np.flatnonzero(seen)
        yield pa.record_batch(
            {
                "unit": seen_ids,
                "class": 1 + (contexts[seen_ids] @ log_probs[1:].T).argmax(axis=1),
            }
        )

    partial_counts = map_text_batches(
        texts, count_contexts, "unit long, places array<int>, counts array<int>"
    )
    assignments = (
        partial_counts.repartition("unit")
        .mapInArrow(assign_classes, "unit long, class long")
        .toArrow()
    )
    updated_classes = classes.copy()
    updated_classes[assignments["unit"].to_numpy()] = assignments["class"].to_numpy()
    return updated_classes


def _get_top_tokens(counts: DataFrame, n_tokens: int, size: int) -> pa.Table:
    """Return up to ``size`` of the most frequent short tokens. A minimum count caps the sort at ``32 * size`` rows."""
    is_candidate = (F.col("count") > n_tokens // (32 * size)) & (
        F.length("token") <= MAX_BROADCAST_TOKEN_BYTES
    )
    return (
        counts.where(is_candidate)
        .orderBy(F.desc("count"), "token")
        .limit(size)
        .toArrow()
    )


def _witten_bell(bigrams: np.ndarray, in_use: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities from bigram counts with Witten-Bell smoothing.

    Each class backs off to unigram class frequencies, weighted by its number of distinct successors.
    """
    unigrams = bigrams.sum(axis=0) + in_use
    n_successors = np.maximum((bigrams > 0).sum(axis=1, keepdims=True), 1)
    return (bigrams + n_successors * unigrams / unigrams.sum()) / (
        bigrams.sum(axis=1, keepdims=True) + n_successors
    )


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    n_words: int = 65_535,
    seed_words: int = 1023,
    n_endings: int = 511,
    sweeps: int = 1,
) -> ClassModel:
    """Fit the model on the full ``text`` of every row, including duplicates. Null text is treated as empty.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
    Up to ``n_words`` words and ``n_endings`` suffixes become units. The suffixes and the top
    ``seed_words`` words seed the classes, using their square bigram matrix collected on the driver.
    Each of the ``sweeps`` over the remaining words takes two passes over the texts. Each suffix
    unit reserves probability mass in its class for out-of-vocabulary words.
    """
    texts = docs.select(sanitized_text().alias("text"))
    counts = materialize(_count_tokens(texts))
    n_tokens, n_distinct = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    word_counts = counts.where(F.length("token") > 0)
    top_words = _get_top_tokens(word_counts, n_tokens, n_words)
    n_frequent = np.count_nonzero(top_words["count"].to_numpy() >= MIN_EXCHANGED_COUNT)
    frequent_words = top_words["token"][: max(seed_words, n_frequent)].to_pylist()
    word_units = docs.sparkSession.createDataFrame(
        pa.table({"token": [END_TOKEN, *frequent_words]})
    )
    suffixes = (
        word_counts.join(F.broadcast(word_units), "token", "left_anti")
        .groupBy(F.substring("token", -SUFFIX_BYTES, SUFFIX_BYTES).alias("ending"))
        .agg(F.sum("count").alias("count"), F.count("*").alias("words"))
        .orderBy(F.desc("count"), "ending")
        .limit(n_endings)
        .toArrow()
    )
    units = UnitVocabulary(
        pa.array([END_TOKEN, *frequent_words]), suffixes["ending"].combine_chunks()
    )
    seeds = UnitVocabulary(
        pa.array([END_TOKEN, *frequent_words[:seed_words]]), units.endings
    )
    seed_bigrams = _count_bigrams(texts, seeds.of, len(seeds))
    seed_classes = fit_exchange_clustering(seed_bigrams, n_classes)
    classes = np.append(
        seed_classes[seeds.of(units.words)], seed_classes[len(seeds.words) :]
    )
    class_bigrams = count_class_bigrams(seed_bigrams, seed_classes, n_classes)
    for _ in range(sweeps):
        classes = _exchange_in_parallel(
            texts,
            units,
            classes,
            class_bigrams,
            range(len(seeds.words), len(units.words)),
        )
        class_bigrams = _count_bigrams(
            texts, lambda tokens, classes=classes: classes[units.of(tokens)], n_classes
        )

    words_per_suffix = suffixes["words"].to_numpy()
    n_other_words = max(0, n_distinct - len(units.words) - words_per_suffix.sum())
    class_sizes = np.bincount(
        classes,
        [*np.ones(len(units.words)), *(words_per_suffix + 1), n_other_words + 1],
        n_classes,
    )
    masses = class_bigrams.sum(axis=0) + SMOOTHING_PSEUDOCOUNT * class_sizes
    return ClassModel(
        counts,
        n_tokens,
        n_distinct,
        units,
        classes,
        _witten_bell(class_bigrams, class_sizes > 0),
        masses,
    )


def score_texts(
    docs: DataFrame, model: ClassModel, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Score every row of ``docs``, including duplicates and null ids. Only ``doc_id`` and ``text`` are read.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability of the full text), per-token ``perplexity``, and ``base_score`` (the log10 probability
    under an additively smoothed unigram model). Null or empty text is scored as a single end token.
    A model fitted on an empty corpus treats every token as unknown and still gives finite scores.
    """
    get_lookup = cache_per_worker(
        docs.sparkSession,
        pa.table,
        _get_top_tokens(model.counts, model.n_tokens, broadcast_words),
    )
    units = model.units
    classes = model.classes
    in_use = model.class_masses > 0
    log_transition_weights = np.zeros_like(model.transitions)
    log_transition_weights[:, in_use] = np.log10(
        model.transitions[:, in_use] / model.class_masses[in_use]
    )

    def compute_partial_scores(texts: pa.Array) -> pa.StructArray:
        """Score texts treating non-broadcast tokens as unseen, and return those tokens for later correction."""
        vocabulary, token_ids, offsets = _tokenize(texts)
        counts = (
            get_lookup()["count"]
            .take(pc.index_in(vocabulary, get_lookup()["token"]))
            .fill_null(0)
            .to_numpy()
        )
        sequence = classes[units.of(vocabulary)][token_ids]
        rare_positions = np.flatnonzero((counts == 0)[token_ids])
        return struct_array(
            n_tokens=np.diff(offsets),
            log_counts=row_sums(
                np.log10(counts + SMOOTHING_PSEUDOCOUNT)[token_ids], offsets
            ),
            log_steps=row_sums(
                log_transition_weights[np.roll(sequence, 1), sequence], offsets
            ),
            rare=list_array(
                np.searchsorted(rare_positions, offsets),
                vocabulary.take(token_ids[rare_positions]),
            ),
        )

    schema = "n_tokens long, log_counts double, log_steps double, rare array<binary>"
    score_struct = make_text_udf(
        docs.sparkSession, compute_partial_scores, schema, CHUNK_BYTES
    )(sanitized_text()).alias("part")
    # Checkpoint so the nondeterministic row ids are stable before they are used as a join key.
    with_row_ids = docs.select("doc_id", score_struct).select(
        "doc_id", "part.*", F.monotonically_increasing_id().alias("row")
    )
    partial_scores = materialize(with_row_ids)
    corrections = (
        partial_scores.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("found"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING_PSEUDOCOUNT)).alias(
                "correction"
            ),
        )
    )
    log_counts = F.col("log_counts") + F.zeroifnull("correction")
    log_total = math.log10(
        model.n_tokens + SMOOTHING_PSEUDOCOUNT * (model.n_distinct + 1)
    )
    scored = partial_scores.withColumn("rare", F.size("rare")).join(
        corrections, "row", "left"
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("rare") + F.zeroifnull("found")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_steps")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))


def run_class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a class-based language model on a 90% training split and score every document."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(0, 10)
    model = fit_class_model(docs.where(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
