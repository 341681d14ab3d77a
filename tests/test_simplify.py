"""Tests for trajectory simplification against a recursive Douglas-Peucker reference implementation."""

import math
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import samples, sql, collect_tuples
from ticscope.operators.kernels import douglas_peucker
from ticscope.operators.reshaping import simplify
from ticscope.sources.tables import open_model


def distance_to_segment(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    squared_length = dx * dx + dy * dy
    fraction = (
        ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / squared_length
        if squared_length
        else 0
    )
    fraction = min(1, max(0, fraction))
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def reference_douglas_peucker_count(points, tolerance):
    if len(points) <= 2:
        return len(points)
    deviations = [distance_to_segment(point, points[0], points[-1]) for point in points]
    farthest_index = deviations.index(max(deviations))
    if deviations[farthest_index] <= tolerance:
        return 2
    return (
        reference_douglas_peucker_count(points[: farthest_index + 1], tolerance)
        + reference_douglas_peucker_count(points[farthest_index:], tolerance)
        - 1
    )


def assert_within_tolerance(points, retained_indices, tolerance):
    assert retained_indices[0] == 0 and retained_indices[-1] == len(points) - 1
    for start, end in zip(retained_indices, retained_indices[1:]):
        for point in points[start:end]:
            assert (
                distance_to_segment(point, points[start], points[end])
                <= tolerance + 1e-9
            )


coordinates = st.integers(-60, 60)


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_each_polyline_in_batch_is_simplified_within_tolerance(polylines):
    points = np.array([complex(*point) for line in polylines for point in line])
    is_line_start = np.array(
        [index == 0 for line in polylines for index in range(len(line))]
    )
    for depth in (0, 64):
        retained_mask = douglas_peucker(
            points,
            is_line_start,
            16,
            np.full(len(points), depth),
            np.arange(len(points)) % 7,
        )
        for line, line_mask in zip(
            polylines, np.split(retained_mask, np.flatnonzero(is_line_start)[1:])
        ):
            assert_within_tolerance(line, np.flatnonzero(line_mask), 16)


@pytest.mark.parametrize("study", ["awkward", "small_study"])
def test_retained_sample_count_matches_reference_regardless_of_batching(
    spark, configure, request, study
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    folder = request.getfixturevalue(study)
    result = collect_tuples(
        simplify(open_model(spark, folder).telemetry, piece_samples=500)
    )
    input_rows = collect_tuples(
        sql(
            folder,
            "SELECT tel_id, participant_id, tic, pos_x, pos_y FROM telemetry ORDER BY 2, 3, 4, 5, 1",
        )
    )
    retained_rows, expected_count = set(result), 0
    assert len(retained_rows) == len(result) and retained_rows <= set(input_rows)
    for _, rows in groupby(input_rows, key=lambda row: row[1]):
        rows = list(rows)
        points = [row[3:] for row in rows]
        assert_within_tolerance(
            points,
            [index for index, row in enumerate(rows) if row in retained_rows],
            16,
        )
        expected_count += reference_douglas_peucker_count(points, 16)
    assert len(retained_rows) == expected_count
    assert retained_rows == set(
        collect_tuples(simplify(open_model(spark, folder).telemetry))
    )


def test_collinear_out_and_back_path_retains_turning_point(model_of):
    out_and_back_path = [(tic, 100 - abs(tic - 100), 0) for tic in range(0, 191, 10)]
    simplified_df = simplify(model_of(telemetry=samples(a=out_and_back_path)).telemetry)
    assert sorted(collect_tuples(simplified_df.select("tic"))) == [(0,), (100,), (190,)]


def test_long_straight_and_stationary_trajectories_retain_only_endpoints(spark):
    def make_trajectory(name, num_samples, tic_expr, x_expr):
        columns = [
            f"'{name}' || id AS tel_id",
            f"'{name}' AS participant_id",
            f"int({tic_expr}) AS tic",
        ]
        return spark.range(num_samples).selectExpr(
            *columns, f"double({x_expr}) AS pos_x", "7D AS pos_y"
        )

    stationary_df = make_trajectory(
        "kiosk", 20_000, "id div 100 * 500000 + id % 100", "3"
    )
    trajectories_df = (
        make_trajectory("long", 10_001, "id", "id")
        .union(make_trajectory("longer", 100_000, "id", "id"))
        .union(stationary_df)
    )
    retained_ids = sorted(
        tel_id
        for (tel_id,) in collect_tuples(
            simplify(trajectories_df, piece_samples=10_000).select("tel_id")
        )
    )
    assert retained_ids == [
        "kiosk0",
        "kiosk19999",
        "long0",
        "long10000",
        "longer0",
        "longer99999",
    ]


def test_long_zigzag_does_not_require_one_pass_per_point():
    indices = np.arange(50_000)
    random_priorities = np.random.default_rng(0).permutation(indices)
    assert douglas_peucker(
        100 * indices + 100j * (indices % 2),
        indices == 0,
        16,
        0 * indices,
        random_priorities,
    ).all()


def test_plan_size_estimate_stays_bounded_after_repeated_splits(model_of):
    arc = [(tic, 10.0 * tic, float(tic * tic)) for tic in range(64)]
    simplified_df = simplify(
        model_of(telemetry=samples(a=arc)).telemetry, piece_samples=24
    )
    estimated_bytes = (
        simplified_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(str(estimated_bytes)) < 2**40
    assert simplified_df.count() == reference_douglas_peucker_count(
        [point[1:] for point in arc], 16
    )
