"""Full refresh of the model's game tables from staging."""

from __future__ import annotations

import json
import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import LoadRefusedError
from ticscope.loading.merge import reset_merge_history
from ticscope.loading.normalise import build_telemetry, normalise, count_sector_visits
from ticscope.loading.staging import (
    QUARANTINE,
    filter_valid_rows,
    filter_invalid_rows,
    with_source_location,
)
from ticscope.operators.constraints import utc_now
from ticscope.operators.relational import row_counts, union_all
from ticscope.operators.sequences import SEQUENCE_STATS_KEY, measure
from ticscope.operators.trajectories import SESSION_TRACK
from ticscope.quality.violations import require_integrity
from ticscope.schema import ANSWERS, GAME_TABLES, ITEMS, RESPONSES, STAGING, TELEMETRY
from ticscope.session import run_concurrently
from ticscope.sources.tables import open_model, open_target, read_table
from ticscope.sources.warehouse import Transaction, Snapshot

log = logging.getLogger(__name__)

MAX_REPORTED_REASONS = 10

# Maps each load summary column to the table whose rows it counts.
SUMMARY_COUNTS = {
    "usuarios": "volunteers",
    "jugadores": "players",
    "mapas": "game_maps",
    "sectores": "sectors",
    "partidas": "games",
    "eventos": "telemetry",
    "rejected": QUARANTINE,
}


def require_loadable(staging: DataFrame) -> None:
    """Raise ``LoadRefusedError`` with the most common reasons if any staging row is invalid."""
    top_reasons = (
        filter_invalid_rows(staging)
        .groupBy("reasons")
        .count()
        .orderBy(F.desc("count"), "reasons")
        .take(MAX_REPORTED_REASONS)
    )
    if top_reasons:
        raise LoadRefusedError(
            "Unloadable staging rows: "
            + "; ".join(f"{count} with {reasons}" for reasons, count in top_reasons)
        )


def load_core(
    change: Transaction,
    staging: DataFrame,
    titles: DataFrame,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> None:
    """Overwrite the seven game tables with the data in ``staging``.

    Invalid rows are quarantined or, if ``strict``, fail the whole load. Volunteers are replaced
    too, so their answer sheets and responses are cleared; questionnaires are kept. Before the
    transaction commits, keys are validated on the written tables and session statistics are computed.
    """
    if strict:
        require_loadable(staging)
    valid_rows = filter_valid_rows(staging)
    tables = normalise(
        build_telemetry(valid_rows),
        count_sector_visits(valid_rows),
        titles,
        loaded_at or utc_now(),
    )
    change.replace({**tables, QUARANTINE: filter_invalid_rows(staging)})
    change.clear(ANSWERS.name, RESPONSES.name)
    reset_merge_history(change)
    checks = [
        partial(require_integrity, change.model, GAME_TABLES),
        partial(measure_sessions, change),
    ]
    run_concurrently(change.spark, lambda check: check(), checks)


def measure_sessions(change: Transaction) -> None:
    """Record long sessions in metadata, so trajectory queries need not recount until the samples change."""
    stats = measure(
        change.read(TELEMETRY.name), SESSION_TRACK.keys, SESSION_TRACK.clock
    )
    change.annotate(
        TELEMETRY.name, SESSION_TRACK.keys[0], {SEQUENCE_STATS_KEY: json.dumps(stats)}
    )


def build_load_summary(snapshot: Snapshot) -> DataFrame:
    """Return one row with the counts of stored users, players, maps, sectors, games, samples and rejected rows."""
    counts = row_counts(
        {column: snapshot.read(table) for column, table in SUMMARY_COUNTS.items()}
    )
    return counts.groupBy().pivot("table_name", list(SUMMARY_COUNTS)).sum("rows")


def run_core_model_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Rebuild the game tables from the valid staging rows, and return the load summary."""
    with open_target(spark, target).change() as change:
        load_core(
            change,
            with_source_location(read_table(spark, folder, STAGING)),
            open_model(spark, folder).game_maps,
        )
    return build_load_summary(change)


def run_core_reload_all_or_nothing(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Reload an existing model in strict mode, first from all staging rows and then from only the valid ones.

    A single invalid row fails the first attempt and leaves every table unchanged. The reason is logged.
    Returns each table's row count at the start and after each attempt.
    """
    warehouse = open_target(spark, target, start_from=folder)
    staging = with_source_location(read_table(spark, folder, STAGING))
    snapshots = {"rows_before": warehouse.snapshot().model}
    for phase, rows in (
        ("rows_after_first", staging),
        ("rows_after_second", filter_valid_rows(staging)),
    ):
        try:
            with warehouse.change() as change:
                load_core(change, rows, change.model.game_maps, strict=True)
        except LoadRefusedError as error:
            log.warning("The reload was refused and the model is unchanged. %s", error)
        snapshots[phase] = warehouse.snapshot().model
    table_names = [table.name for table in (*GAME_TABLES, ITEMS, ANSWERS, RESPONSES)]
    counts = union_all(
        row_counts({name: model[name] for name in table_names}).withColumn(
            "moment", F.lit(phase)
        )
        for phase, model in snapshots.items()
    )
    return counts.groupBy("table_name").pivot("moment", list(snapshots)).sum("rows")
