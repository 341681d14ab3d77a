"""Tests comparing sliced window operations with plain Python loops under each slicing strategy."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_named_query,
    assert_rows_equal,
    samples,
    collect_tuples,
)
from ticscope.operators.sequences import (
    MIN_ROWS_TO_SPLIT,
    SLICE_COLUMN,
    UNSPLIT_SLICE,
    with_running_total,
    with_shifted_columns,
)
from ticscope.operators.trajectories import (
    SESSION_TRACK,
    Track,
    path_lengths,
    steps,
    segment_trajectories,
)
from ticscope.plans.movement import run_trajectory_resample
from ticscope.quality.violations import run_duplicate_tics
from ticscope.sources.tables import open_model

# For each slicing strategy: the MIN_ROWS_TO_SPLIT value and tic increments that trigger it for the long session.
SLICING_CASES = {
    "not at all": ("10000", [0, 1, 35, 35, 71]),
    "by the clock": ("0", [0, 1, 35, 35, 35, 71, 1500, 5000]),
    "by ranges": ("0", [0] * 30 + [35, 71]),
}


@pytest.fixture(params=SLICING_CASES)
def walks(request, configure):
    min_rows, tic_increments = SLICING_CASES[request.param]
    configure({MIN_ROWS_TO_SPLIT: min_rows})
    rng = random.Random(3)

    def make_random_walk(num_samples):
        tics = accumulate(rng.choices(tic_increments, k=num_samples - 1), initial=-140)
        x_positions = accumulate(rng.choices([0.0, 0.0, 0.0, 3.0, -5.0], k=num_samples))
        return sorted((tic, x, x % 2) for tic, x in zip(tics, x_positions))

    return {
        "kiosk": make_random_walk(600),
        "single": make_random_walk(1),
        "pair": make_random_walk(2),
        "short": make_random_walk(15),
    }


@pytest.fixture
def folder(walks, folder_of):
    rows = samples(**walks)
    random.Random(5).shuffle(rows)
    return folder_of(telemetry=rows)


@pytest.fixture
def telemetry(spark, folder):
    return open_model(spark, folder).telemetry


def length(points):
    return sum(math.dist(start[1:], end[1:]) for start, end in zip(points, points[1:]))


def test_only_long_sequence_is_split_and_slice_size_is_bounded(telemetry, request):
    slice_counts = collect_tuples(
        SESSION_TRACK.points(telemetry).groupBy("participant_id", SLICE_COLUMN).count()
    )
    split_sessions = {
        name for name, slice_id, _ in slice_counts if slice_id != UNSPLIT_SLICE
    }
    if request.node.callspec.id == "not at all":
        assert not split_sessions
    else:
        assert (
            split_sessions == {"kiosk"}
            and max(size for *_, size in slice_counts) <= 618 / 8
        )


@pytest.mark.parametrize("ahead", [False, True])
def test_lag_and_lead_span_slices_shorter_than_offset(telemetry, walks, ahead):
    def get_shifted_id(name, index, offset):
        index += offset if ahead else -offset
        return f"{name}-{index:06}" if 0 <= index < len(walks[name]) else None

    shifts = {f"by_{offset}": ("tel_id", offset) for offset in (1, 2, 4)}
    result_df = with_shifted_columns(
        telemetry, SESSION_TRACK.keys, SESSION_TRACK.sample_order, shifts, ahead
    )
    expected = [
        [get_shifted_id(name, index, offset) for offset in (0, 1, 2, 4)]
        for name in walks
        for index in range(len(walks[name]))
    ]
    assert_rows_equal(result_df.select("tel_id", *shifts), expected)


def test_running_total(telemetry, walks):
    result_df = with_running_total(
        telemetry, SESSION_TRACK.keys, SESSION_TRACK.sample_order, "tic", "so_far"
    )
    totals = {
        name: accumulate(tic for tic, _, _ in points) for name, points in walks.items()
    }
    expected = [
        (f"{name}-{index:06}", total)
        for name in walks
        for index, total in enumerate(totals[name])
    ]
    assert_rows_equal(result_df.select("tel_id", "so_far"), expected)


def test_path_lengths_include_steps_across_slice_boundaries(telemetry, walks):
    result_df = path_lengths(telemetry).select(
        "participant_id", "samples", "dist", "start_x", "last_tic", "end_x"
    )
    expected = [
        (
            name,
            len(points),
            length(points) if len(points) > 1 else None,
            points[0][1],
            *points[-1][:2],
        )
        for name, points in walks.items()
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("min_tics", [0, 35])
def test_segments_are_numbered_and_measured_across_slices(telemetry, walks, min_tics):
    expected = []
    for name, points in walks.items():
        previous_end = None
        for segment_number, (_, segment) in enumerate(
            groupby(points, key=lambda point: point[1] // 10), 1
        ):
            segment = list(segment)
            gap = previous_end and segment[0][0] - previous_end[0]
            if segment[-1][0] - segment[0][0] >= min_tics:
                expected.append(
                    (
                        name,
                        segment_number,
                        len(segment),
                        float(length(segment)),
                        segment[0][0],
                        segment[-1][0],
                        *segment[0][1:],
                        gap,
                    )
                )
            previous_end = segment[-1]
    assert_rows_equal(
        segment_trajectories(
            telemetry, F.expr("floor(pos_x / 10) <> floor(px / 10)"), min_tics
        ),
        expected,
    )


def test_tic_spanning_slice_boundary_is_treated_as_one_tic(spark, folder):
    assert_matches_named_query(
        run_trajectory_resample(spark, folder), folder, "trajectory_resample"
    )
    assert_matches_named_query(
        run_duplicate_tics(spark, folder), folder, "duplicate_tics"
    )


def test_track_supports_custom_column_mapping(spark):
    rows = [
        ("a", 1, 5, 3.0, 4.0, "r2"),
        ("a", 1, 2, 0.0, 0.0, "r1"),
        ("a", 2, 9, 1.0, 1.0, "r3"),
    ]
    positions_df = spark.createDataFrame(
        rows, "fleet string, van int, second int, east double, north double, fix string"
    )
    track = Track(
        keys=("fleet", "van"), clock="second", x="east", y="north", row_id="fix"
    )
    assert_rows_equal(
        steps(positions_df, track).select("fix", "step"),
        [("r1", None), ("r2", 5.0), ("r3", None)],
    )
