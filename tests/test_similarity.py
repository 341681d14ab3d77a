"""Tests for set similarity search against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from tests.support import run_named_query, collect_tuples
from ticscope.operators.similarity import (
    LARGE_GROUP_THRESHOLD,
    RECALL,
    build_band_index,
    summarise_sets,
    find_similar_sets,
)
from ticscope.plans.routes import run_similar_routes


def assert_valid_matches_with_high_recall(result_df, true_matches):
    matches = collect_tuples(result_df)
    assert (
        len(matches)
        == len({set_id for set_id, _, _ in matches})
        >= 0.98 * len({set_id for set_id, _ in true_matches})
    )
    assert all(
        true_matches[set_id, match_id] == similarity
        for set_id, match_id, similarity in matches
    )


def make_similar_sets():
    """Return ``(group, owner, elements)`` by set ID: variants of a few base sets, duplicates, and pairs at the similarity threshold."""
    rng = random.Random(11)
    base_sets = [set(rng.sample(range(90), size)) for size in (3, 5, 8, 12, 20, 33, 60)]
    sets = [
        (
            rng.choice("ab"),
            f"o{rng.randrange(6)}",
            base_set ^ set(rng.sample(range(90), rng.randrange(7))),
        )
        for base_set in base_sets
        for _ in range(40)
    ]
    sets += [("copies", "kiosk", set(range(6)))] * 50 + [
        ("copies", "visitor", set(range(7)))
    ]
    sets += [("one owner", "kiosk", set(range(6)))] * 3
    for size in range(5, 60):
        sets += [
            (f"edge {size}", "big", set(range(size))),
            (f"edge {size}", "small", set(range(size // 5, size))),
        ]
    # Sets this large saturate the sketch, so it cannot distinguish the only true match from the near misses.
    for group in ("large 1", "large 2", "large 3"):
        sets += [
            (group, "seeker", set(range(1500))),
            (group, "decoy", set(rng.sample(range(1500), 1201))),
        ]
        sets += [(group, "decoy", set(rng.sample(range(1500), 1199))) for _ in range(8)]
    return dict(enumerate(sets))


@pytest.mark.parametrize(
    ("threshold", "crowd"),
    [
        (0.8, LARGE_GROUP_THRESHOLD),
        (0.5, LARGE_GROUP_THRESHOLD),
        (1.0, LARGE_GROUP_THRESHOLD),
        (0.8, 2),
    ],
)
def test_find_similar_sets_returns_valid_matches_with_high_recall(
    spark, threshold, crowd
):
    sets = make_similar_sets()
    rows = [
        {"set_id": set_id, "group": group, "owner": owner, "element": element}
        for set_id, (group, owner, elements) in sets.items()
        for element in elements
    ]
    similarities = {
        (left_id, right_id): len(left_set & right_set) / len(left_set | right_set)
        for left_id, (left_group, left_owner, left_set) in sets.items()
        for right_id, (right_group, right_owner, right_set) in sets.items()
        if left_group == right_group
        and left_owner != right_owner
        and min(len(left_set), len(right_set)) >= 4
    }
    elements = spark.createDataFrame(pa.Table.from_pylist(rows))
    result_df = find_similar_sets(
        elements, threshold, min_size=4, shelf_size=1, crowd=crowd
    )
    assert_valid_matches_with_high_recall(
        result_df,
        {
            pair: jaccard
            for pair, jaccard in similarities.items()
            if jaccard >= threshold
        },
    )


def test_longer_lsh_bands_reduce_candidate_pairs_in_large_groups(spark):
    rng, num_sets = random.Random(5), 1600
    rows = [
        {"set_id": set_id, "group": "map", "owner": set_id, "element": element}
        for set_id in range(num_sets)
        for element in rng.sample(range(60), 36)
    ]
    elements = spark.createDataFrame(pa.Table.from_pylist(rows))

    def count_candidate_pairs(large_group_threshold):
        band_counts_df = (
            build_band_index(
                elements, summarise_sets(elements), 0.8, RECALL, large_group_threshold
            )
            .groupBy("band")
            .count()
        )
        return band_counts_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]

    assert (
        count_candidate_pairs(large_group_threshold=num_sets // 64)
        < count_candidate_pairs(large_group_threshold=num_sets) / 16
    )


def test_similar_routes_match_sessions_of_other_players_on_same_map(spark, small_study):
    pairs = run_named_query(small_study, "session_similarities")
    matches = {
        (row["participant_id"], row["match_id"]): row["similarity"]
        for row in pairs
        if row["similarity"] >= 0.8
    }
    assert matches
    assert_valid_matches_with_high_recall(
        run_similar_routes(spark, small_study), matches
    )
