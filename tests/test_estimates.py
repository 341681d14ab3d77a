"""Test sketch-based estimates against exact counts and ranks."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_rows_equal,
    collect_dicts,
    run_named_query,
    collect_tuples,
)
from ticscope.model import Model
from ticscope.plans import estimates


def test_small_player_counts_are_exact(spark, awkward):
    players_by_cell = defaultdict(list)
    for row in run_named_query(awkward, "mapped_steps"):
        players_by_cell[row["map_id"], row["cell_x"], row["cell_y"]].append(
            row["player_id"]
        )
    expected = [
        (*cell, len(player_ids), len(set(player_ids)))
        for cell, player_ids in players_by_cell.items()
    ]
    assert_rows_equal(estimates.run_approx_cell_players(spark, awkward), expected)


@pytest.mark.parametrize("study", ["awkward", "small_study"])
def test_speed_quantiles_are_within_rank_error_tolerance(spark, request, study):
    folder = request.getfixturevalue(study)
    speeds_by_map = defaultdict(list)
    for row in run_named_query(folder, "mapped_steps"):
        if 1 <= (row["elapsed"] or 0) <= 70:
            speeds_by_map[row["map_id"]].append(row["step"] / row["elapsed"])
    result = collect_dicts(estimates.run_approx_speed_quantiles(spark, folder))
    assert {row["map_id"]: row["steps"] for row in result} == {
        map_id: len(speeds_by_map[map_id]) for map_id in speeds_by_map
    }
    for row in result:
        sorted_speeds = sorted(speeds_by_map[row["map_id"]])
        steps = row["steps"]
        for name, quantile in estimates.QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.002) * steps))
            max_rank = min(steps, math.ceil((quantile + 0.002) * steps))
            assert (
                sorted_speeds[min_rank - 1] <= row[name] <= sorted_speeds[max_rank - 1]
            )


def test_overlapping_high_cardinality_sketches_merge_across_date_ranges(
    spark, warehouse
):
    players_by_day = {
        0: range(0, 60_000),
        1: range(30_000, 90_000),
        7: range(80_000, 100_000),
        20: range(3),
    }
    start_date = date(2025, 3, 3)
    telemetry_sql = " UNION ALL ".join(
        f"SELECT string(id) AS participant_id, TIMESTAMP_NTZ '{start_date + timedelta(day)} 23:59:59' AS registered_at "
        f"FROM range({players.start}, {players.stop})"
        for day, players in players_by_day.items()
    )
    participants_df = spark.range(100_000).selectExpr(
        *(f"string(id) AS {entity}_id" for entity in ("participant", "game", "player"))
    )
    with warehouse.change() as transaction:
        model = Model(
            spark,
            {"telemetry": spark.sql(telemetry_sql), "participants": participants_df},
        )
        transaction.replace({"days": estimates.daily_player_sketches(model)})
    result = sorted(
        collect_tuples(estimates.estimate_active_players(warehouse.read("days")))
    )
    assert [row[:2] for row in result] == [
        (start_date + timedelta(day), len(players))
        for day, players in players_by_day.items()
    ]
    assert [row[2] for row in result] == pytest.approx(
        [60_000, 60_000, 20_000, 3], rel=0.03
    )
    assert [row[3] for row in result] == pytest.approx(
        [60_000, 90_000, 70_000, 3], rel=0.03
    )
    ((monthly_players,),) = collect_tuples(
        estimates.estimate_players_between(
            warehouse.read("days"), start_date, start_date + timedelta(30)
        )
    )
    assert monthly_players == pytest.approx(100_000, rel=0.03)


def test_stores_one_sketch_per_day(spark, awkward, warehouse):
    result = estimates.run_approx_active_players(spark, awkward, warehouse.root)
    assert result.count() == warehouse.read(estimates.DAILY_PLAYERS).count() == 2
