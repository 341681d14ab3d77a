"""Find one similar set with a different owner for each set, using MinHash LSH instead of comparing all pairs.

Every match is verified exactly, and a set whose only match lies exactly on the threshold is still
found with the stated recall. Four techniques limit the search space.

* Only sets that agree on a whole band of MinHash values are compared. Bands are long enough that
  low-overlap sets rarely collide, and are longer in larger groups, which have more such sets.
* Sets that share a band are hashed into small buckets. Each set probes one bucket, then progressively
  more, and stops at its first match. A set without a match probes every bucket.
* In a large group the first few bands resolve most sets, so only those bands are bucketed. Unmatched
  sets search all remaining bands in a single join over numeric columns only.
* A fixed-size parity sketch gives a lower bound on the Hamming distance and prunes nearly all false
  positives inside the join. The top remaining candidate is verified on its elements, which are never
  collected into one row. If it fails verification, all of the set's candidates are verified.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.operators.relational import (
    first_per_group,
    join_aggregated,
    fanout_join,
    spread,
    union_all,
)
from ticscope.session import materialize

BUCKET_SIZE = 4
PROBE_GROWTH_FACTOR = 32
RECALL = 0.99
# Target per-band collision probability for a pair on the threshold, in groups of up to LARGE_GROUP_THRESHOLD sets.
BAND_COLLISION_PROBABILITY = 0.1
LARGE_GROUP_THRESHOLD = 2_000
MAX_BAND_LENGTH = 48
# Number of bands that are bucketed in a large group.
INITIAL_BANDS = 2

_SKETCH_COLUMNS = ["sketch_0", "sketch_1", "sketch_2", "sketch_3"]
_CONTENT_KEY = ["group", "size", "digest_0", "digest_1"]
_SET_SUMMARY_COLUMNS = ["set_id", "owner", "size", *_SKETCH_COLUMNS]
_MATCH_COLUMNS = ["match_id", "similarity"]


def find_similar_sets(
    elements: DataFrame,
    threshold: float,
    min_size: int = 1,
    recall: float = RECALL,
    shelf_size: int = BUCKET_SIZE,
    crowd: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return one row per matched set, with ``set_id``, ``match_id`` and their Jaccard ``similarity``.

    ``elements`` has one row per ``set_id`` and ``element``, with the set's ``group`` and ``owner``.
    A match is in the same group, has a different owner, and meets ``threshold``. Sets smaller than
    ``min_size`` are excluded. Groups of more than ``crowd`` distinct sets use more and longer bands
    for the same recall.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    elements = materialize(elements.select("set_id", "group", "owner", "element"))
    sets = materialize(summarise_sets(elements).where(F.col("size") >= min_size))
    distinct = materialize(first_per_group(sets, [*_CONTENT_KEY, "owner"], ["set_id"]))
    band_index = materialize(
        _assign_buckets(
            build_band_index(
                elements, distinct, threshold, recall, crowd, INITIAL_BANDS
            ),
            shelf_size,
        )
    )
    matches = _probe_buckets(band_index, elements, min_jaccard)
    large_groups = _choose_band_params(distinct, threshold, recall, crowd).where(
        F.col("crowded") & (F.col("bands") > INITIAL_BANDS)
    )
    if not large_groups.isEmpty():
        matches = materialize(matches)
        matches = matches.unionByName(
            _search_remaining_bands(
                _flag_representatives(distinct).join(large_groups, "group"),
                matches,
                elements,
                min_jaccard,
            )
        )
    matches_by_content = distinct.join(matches, "set_id").select(
        *_CONTENT_KEY, "owner", *_MATCH_COLUMNS
    )
    return sets.join(matches_by_content, [*_CONTENT_KEY, "owner"]).select(
        "set_id", *_MATCH_COLUMNS
    )


def _probe_buckets(
    band_index: DataFrame, elements: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find a match for every set that has one, probing progressively more buckets for unmatched sets."""
    max_buckets = band_index.agg(F.max("shelves")).first()[0] or 1
    results, unmatched, start = [], band_index, 0
    while start < max_buckets:
        stop = max(1, start * PROBE_GROWTH_FACTOR)
        candidates = _find_candidate_pairs(
            unmatched, band_index, start, stop, min_jaccard
        )
        top_candidates = first_per_group(
            candidates, ["set_id"], ["least_distance", "match_id"]
        )
        results.append(
            materialize(_verify_candidates(top_candidates, elements, min_jaccard))
        )
        unmatched = unmatched.join(results[-1].where("matches"), "set_id", "left_anti")
        start = stop

    matches = union_all(results).where("matches")
    false_positives = union_all(results).where("NOT matches")
    if false_positives.isEmpty():
        return matches
    all_candidates = _find_candidate_pairs(
        unmatched.join(false_positives, "set_id", "left_semi"),
        band_index,
        0,
        max_buckets,
        min_jaccard,
    ).distinct()
    fallback_matches = _verify_candidates(all_candidates, elements, min_jaccard).where(
        "matches"
    )
    return matches.unionByName(
        first_per_group(
            fallback_matches, ["set_id"], [F.desc("similarity"), "match_id"]
        )
    )


def _search_remaining_bands(
    sets: DataFrame, matches: DataFrame, elements: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Match the sets not yet in ``matches``, using all bands after the first ``INITIAL_BANDS``."""
    sets = sets.join(matches.select("set_id", "matches"), "set_id", "left").where(
        "offered OR matches IS NULL"
    )
    owner_hash = F.when(F.isnotnull("owner"), F.xxhash64("owner"))
    sets = materialize(
        sets.withColumns(
            {"serial": F.monotonically_increasing_id(), "owner": owner_hash}
        )
    )
    summary_cols = ["serial", *_SET_SUMMARY_COLUMNS[1:]]
    probes = _compute_band_signatures(
        elements, sets.where("matches IS NULL"), summary_cols, INITIAL_BANDS
    ).toDF(*_SET_SUMMARY_COLUMNS, "band")
    targets = _compute_band_signatures(
        elements, sets.where("offered"), summary_cols, INITIAL_BANDS
    )
    targets = targets.toDF(*(f"their_{name}" for name in _SET_SUMMARY_COLUMNS), "band")
    pairs = fanout_join(
        probes, targets, ["band"], sets.agg(F.sum("bands")).first()[0] or 0
    )
    candidates = materialize(
        _prefilter_pairs(pairs, min_jaccard)
        .distinct()
        .toDF("own", "other", "sizes", "least_distance")
        .join(sets.selectExpr("serial AS own", "set_id", "group"), "own")
        .join(
            sets.selectExpr("serial AS other", "set_id AS match_id", "group"),
            ["other", "group"],
        )
        .drop("own", "other", "group")
    )
    top_candidates = first_per_group(
        candidates, ["set_id"], ["least_distance", "match_id"]
    )
    results = materialize(_verify_candidates(top_candidates, elements, min_jaccard))
    false_positives = results.where("NOT matches")
    if false_positives.isEmpty():
        return results
    fallback_matches = _verify_candidates(
        candidates.join(false_positives, "set_id", "left_semi"), elements, min_jaccard
    ).where("matches")
    best_matches = first_per_group(
        fallback_matches, ["set_id"], [F.desc("similarity"), "match_id"]
    )
    return results.where("matches").unionByName(best_matches)


def summarise_sets(elements: DataFrame) -> DataFrame:
    """Compute each set's size, a 128-bit digest for detecting duplicates, and a parity sketch."""
    bit_mask = F.expr("shiftleft(1L, int(xxhash64('bit', element) & 63))")
    word_index = hash_bucket(len(_SKETCH_COLUMNS), F.lit("word"), "element")
    return elements.groupBy("set_id", "group", "owner").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(name), "element")).alias(name)
            for name in _CONTENT_KEY[2:]
        ),
        *(
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
            for i, name in enumerate(_SKETCH_COLUMNS)
        ),
    )


def _choose_band_params(
    sets: DataFrame, threshold: float, recall: float, crowd: int
) -> DataFrame:
    """Choose each group's band ``length`` and number of ``bands`` for the recall; flag large groups as ``crowded``.

    The band collision probability falls with the cube root of the group size. A set's band count and its
    collisions with sets of similarity ``threshold**3`` then both grow with that cube root, and no faster.
    """
    collision_probability = BAND_COLLISION_PROBABILITY / F.cbrt(
        F.greatest(F.count("*") / crowd, F.lit(1))
    )
    ideal_length = F.round(
        F.try_divide(F.log(collision_probability), F.lit(math.log(threshold)))
    )
    length = F.greatest(F.least(ideal_length, F.lit(MAX_BAND_LENGTH)), F.lit(1)).cast(
        "int"
    )
    num_bands = (
        F.ceil(math.log1p(-recall) / F.log1p(-F.pow(F.lit(threshold), "length")))
        if threshold < 1
        else F.lit(1)
    )
    band_params = sets.groupBy("group").agg(
        length.alias("length"), (F.count("*") > crowd).alias("crowded")
    )
    return band_params.withColumn("bands", num_bands.cast("int"))


def build_band_index(
    elements: DataFrame,
    sets: DataFrame,
    threshold: float,
    recall: float,
    crowd: int,
    max_bands: int | None = None,
) -> DataFrame:
    """Return one row per set summary and ``band`` signature, limiting large groups to ``max_bands`` if given."""
    band_params = materialize(_choose_band_params(sets, threshold, recall, crowd))
    if max_bands is not None:
        band_params = band_params.withColumn(
            "bands", F.least("bands", F.when(F.col("crowded"), max_bands))
        )
    signatures = _compute_band_signatures(
        elements, sets.join(band_params, "group"), ["set_id"]
    )
    return (
        _flag_representatives(sets)
        .join(signatures, "set_id")
        .select(*_SET_SUMMARY_COLUMNS, "group", "band", "offered")
    )


def _flag_representatives(sets: DataFrame) -> DataFrame:
    """Flag up to two copies of each set as match targets (``offered``). Their owners differ, so two always suffice."""
    row_number = F.row_number().over(
        Window.partitionBy(*_CONTENT_KEY).orderBy("set_id")
    )
    targets = (
        sets.withColumn("copy_no", row_number)
        .where("copy_no <= 2")
        .select("set_id", F.lit(True).alias("offered"))
    )
    return sets.join(targets, "set_id", "left").withColumn(
        "offered", F.isnotnull("offered")
    )


def _compute_band_signatures(
    elements: DataFrame, sets: DataFrame, set_cols: Sequence[str], skip_bands: int = 0
) -> DataFrame:
    """Return each set's ``set_cols`` with one row per ``band`` signature, omitting the first ``skip_bands``."""
    max_length, num_signatures = sets.agg(
        F.max("length"), F.sum(F.col("bands") - skip_bands)
    ).first()
    min_hashes = (
        F.min(F.when(F.col("length") > i, F.xxhash64("draw", F.lit(i))))
        for i in range(max_length or 1)
    )
    passthrough_cols = [
        F.min(name).alias(name) for name in set_cols if name != "set_id"
    ]
    hashes = spread(
        elements.select("set_id", F.xxhash64("group", "element").alias("hash")),
        ["set_id"],
        num_signatures or 0,
    )
    return (
        hashes.join(sets.hint("shuffle_hash"), "set_id")
        .withColumn("number", F.explode(F.sequence(F.lit(skip_bands + 1), "bands")))
        .withColumn("draw", F.xxhash64("hash", "number"))
        .groupBy("set_id", "number")
        .agg(F.xxhash64(*min_hashes).alias("band"), *passthrough_cols)
        .select(*set_cols, "band")
    )


def _assign_buckets(band_index: DataFrame, shelf_size: int) -> DataFrame:
    """Add each band's bucket count (``shelves``) and each set's bucket (``shelf``). Drop bands with only one set."""
    band_index = materialize(band_index)
    bucket_counts = (
        band_index.groupBy("group", "band")
        .agg(
            F.ceil(F.count_if("offered") / shelf_size).alias("shelves"),
            (F.count("*") > 1).alias("shared"),
        )
        .where("shared")
    )
    return join_aggregated(band_index, bucket_counts, ["group", "band"]).withColumn(
        "shelf", hash_bucket(F.col("shelves"), "set_id", "band")
    )


def _find_candidate_pairs(
    unmatched: DataFrame,
    band_index: DataFrame,
    start: int,
    stop: int,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return candidate pairs from the buckets at offsets ``start`` to ``stop`` (exclusive) from each set's own."""
    offsets = F.sequence(F.lit(start).cast("long"), F.least(F.lit(stop), "shelves") - 1)
    probes = (
        unmatched.where(F.col("shelves") > start)
        .withColumn("offset", F.explode(offsets))
        .select(
            *_SET_SUMMARY_COLUMNS,
            "group",
            "band",
            ((F.col("shelf") + F.col("offset")) % F.col("shelves")).alias("shelf"),
        )
    )
    targets = band_index.where("offered").select(
        *(F.col(name).alias(f"their_{name}") for name in _SET_SUMMARY_COLUMNS),
        "group",
        "band",
        "shelf",
    )
    return _prefilter_pairs(
        probes.join(targets, ["group", "band", "shelf"]), min_jaccard
    )


def _prefilter_pairs(pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep pairs that have different owners and are not ruled out by the sketches' Hamming distance lower bound."""
    min_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col(f"their_{word}")))
        for word in _SKETCH_COLUMNS
    )
    total_size = F.col("size") + F.col("their_size")
    may_match = min_distance * (
        min_jaccard.denominator + min_jaccard.numerator
    ) <= total_size * (min_jaccard.denominator - min_jaccard.numerator)
    return (
        pairs.where(may_match & (F.col("owner") != F.col("their_owner")))
        .select("set_id", "their_set_id", total_size, min_distance)
        .toDF("set_id", "match_id", "sizes", "least_distance")
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Compute each candidate pair's exact Jaccard ``similarity`` and whether it meets the threshold (``matches``)."""
    set_elements = elements.select("set_id", "element")
    match_elements = elements.selectExpr(
        "set_id AS match_id", "element", "true AS also_theirs"
    )
    intersection_size = F.count("also_theirs")
    union_size = F.col("sizes") - F.count("also_theirs")
    meets_threshold = (
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    return (
        candidates.join(set_elements, "set_id")
        .join(match_elements, ["match_id", "element"], "left")
        .groupBy("set_id", "match_id", "sizes")
        .agg(
            (intersection_size / union_size).alias("similarity"),
            meets_threshold.alias("matches"),
        )
    )
