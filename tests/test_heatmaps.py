"""Tests for spatial and gameplay statistics against hand-computed results."""

from datetime import date, datetime

from tests.support import assert_rows_equal, samples, make_solo_games
from ticscope.plans import heatmaps
from ticscope.plans.sightlines import sightline_coverage
from ticscope.plans.survival import survival_by_map
from ticscope.quality.delivery import delivery_health


def make_single_map_model(model_of, **trajectories):
    return model_of(
        telemetry=samples(**trajectories),
        **make_solo_games(dict.fromkeys(trajectories, "m"))
    )


def test_cell_dwell_excludes_gaps_over_70_tics_and_counts_reentries(model_of):
    model = make_single_map_model(
        model_of,
        a=[(0, 0, 0), (70, 249, 0), (141, 250, 0), (150, 0, 0)],
        b=[(5, 1, 1), (5, 1, 1)],
    )
    assert_rows_equal(
        heatmaps.cell_dwell(model), [("m", 0, 0, 3, 2, 70), ("m", 1, 0, 1, 1, 9)]
    )


def test_damage_heatmap_skips_invalid_health_and_counts_each_death_once(model_of):
    readings = [
        (0, 200),
        (0, 201),
        (300, 150),
        (300, None),
        (300, 160),
        (0, 0),
        (0, 0),
        (0, -1),
    ]
    model = make_single_map_model(
        model_of,
        a=[(tic, x, 0, health) for tic, (x, health) in enumerate(readings)],
        b=[(1, 0, 0, 0)],
    )
    assert_rows_equal(
        heatmaps.damage_heatmap(model),
        [("m", 0, 0, 4, 160, 1, 50.0), ("m", 1, 0, 2, 50, 0, 155.0)],
    )


def test_pickup_spots_ignores_respawns_gaps_and_invalid_readings(model_of):
    readings = [
        (0, 50, 5),
        (70, 75, 25),
        (71, 0, 25),
        (72, 100, 50),
        (143, 125, 50),
        (144, 999, 60),
        (145, 126, None),
    ]
    rows = samples(a=[(tic, 0, 0, health) for tic, health, _ in readings])
    telemetry = [
        {**row, "municion": ammunition} for row, (*_, ammunition) in zip(rows, readings)
    ]
    result = heatmaps.pickup_spots(
        model_of(telemetry=telemetry, **make_solo_games({"a": "m"}))
    )
    assert_rows_equal(
        result, [("m", 0, 0, "health", 2, 1, 26), ("m", 0, 0, "ammunition", 1, 1, 20)]
    )


def test_zoom_levels_round_negative_positions_down(model_of):
    model = make_single_map_model(
        model_of, a=[(1, -1, 0), (2, 124, 0), (3, 125, 0), (4, 500, 0)]
    )
    cells = {
        125: {-1: 1, 0: 1, 1: 1, 4: 1},
        250: {-1: 1, 0: 2, 2: 1},
        500: {-1: 1, 0: 2, 1: 1},
        1000: {-1: 1, 0: 3},
    }
    expected = [
        ("m", size, x, 0, count, count / 4)
        for size, counts in cells.items()
        for x, count in counts.items()
    ]
    assert_rows_equal(heatmaps.heatmap_zoom_levels(model), expected)


def test_map_exploration_ranks_ties_equally_and_skips_next_rank(model_of):
    model = make_single_map_model(
        model_of,
        a=[(1, 0, 0), (2, 250, 0)],
        b=[(1, 500, 0), (2, 750, 0)],
        c=[(1, 0, 0), (2, 9, 9)],
    )
    assert_rows_equal(
        heatmaps.map_exploration(model),
        [("m", "a", 2, 0.5, 1), ("m", "b", 2, 0.5, 1), ("m", "c", 1, 0.25, 3)],
    )


def test_hot_zones_connect_only_orthogonally_adjacent_cells_above_mean(model_of):
    visits = {
        (0, 0): 3,
        (0, -1): 3,
        (1, 1): 3,
        (1, 0): 2,
        (5, 5): 1,
        (6, 6): 1,
        (7, 7): 1,
    }
    model = make_single_map_model(
        model_of,
        a=[
            (1, 250 * x, 250 * y)
            for (x, y), count in visits.items()
            for _ in range(count)
        ],
    )
    expected = [
        ("m", 0, 0, 3, 0, -1, 2, 6),
        ("m", 0, -1, 3, 0, -1, 2, 6),
        ("m", 1, 1, 3, 1, 1, 1, 3),
    ]
    assert_rows_equal(heatmaps.hot_zones(model), expected)


def test_abandonment_hotspots_use_only_last_sample_of_closed_games(model_of):
    states = {"a": "abandoned", "b": "finished", "c": "active", "d": "abandoned"}
    model = model_of(
        telemetry=samples(
            a=[(9, 0, 0), (1, 900, 0)],
            b=[(1, 5, 5)],
            c=[(1, 0, 0)],
            d=[(1, 0, 0), (1, 250, 0)],
        ),
        participants=[(name, name, name) for name in states],
        games=[(name, "m", state) for name, state in states.items()],
    )
    assert_rows_equal(
        heatmaps.abandonment_hotspots(model),
        [("m", 0, 0, 2, 1, 0.5), ("m", 1, 0, 1, 1, 1.0)],
    )


def test_survival_censors_participants_who_leave_alive(model_of):
    def make_session(duration_tics, final_health):
        return [(100, 0, 0, 50), (100 + duration_tics, 0, 0, final_health)]

    model = make_single_map_model(
        model_of,
        a=[*make_session(174, 0), (999, 0, 0, 0)],
        b=make_session(174, 9),
        c=make_session(175, 0),
        d=make_session(900, 9),
    )
    assert_rows_equal(
        survival_by_map(model), [("m", 0, 4, 1, 0.75), ("m", 5, 2, 1, 0.375)]
    )


def test_delivery_health_counts_duplicates_gaps_and_out_of_order_samples_by_arrival_date(
    model_of,
):
    days = [3, 4, 3, 3]
    rows = samples(a=[(0, 0, 0), (0, 0, 0), (70, 0, 0), (141, 0, 0)])
    model = model_of(
        telemetry=[
            {**row, "registered_at": datetime(2025, 3, day)}
            for row, day in zip(rows, days)
        ]
    )
    expected = [(date(2025, 3, 3), 3, 0, 1, 71, 1), (date(2025, 3, 4), 1, 1, 0, 0, 0)]
    assert_rows_equal(delivery_health(model.telemetry), expected)


def test_sightline_coverage_includes_fov_and_range_boundaries(model_of):
    """The player stands at a cell's centre, facing east with a 90-degree FOV and south with a 1-degree FOV."""
    views = [
        (0.0, 90.0),
        (0.0, 90.0),
        (270.0, 1.0),
        (360.0, 90.0),
        (0.0, 0.0),
        (float("nan"), 90.0),
        (0.0, None),
    ]
    rows = samples(a=[(1, 125, 125)] * len(views))
    telemetry = [
        {**row, "angulo": heading, "fov": fov}
        for row, (heading, fov) in zip(rows, views)
    ]
    east_cells = [
        (1, -1),
        (1, 0),
        (1, 1),
        (2, -2),
        (2, -1),
        (2, 0),
        (2, 1),
        (2, 2),
        (3, 0),
    ]
    expected = [("m", 0, 0, 0, 0, 7), *(("m", *cell, 2, 1, 0) for cell in east_cells)]
    expected += [("m", 0, -y, 1, 1, 0) for y in (1, 2, 3)]
    assert_rows_equal(
        sightline_coverage(
            model_of(telemetry=telemetry, **make_solo_games({"a": "m"}))
        ),
        expected,
    )
