"""Incremental, exactly-once ingestion of logger CSV files from an upload folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticscope.loading.merge import MERGED, MERGED_FILES, MERGED_GAMES, merge_staging
from ticscope.loading.staging import ACCEPTED, select_accepted_rows, validate_files
from ticscope.operators.relational import row_counts, union_all
from ticscope.sources.uploads import list_uploads, read_uploads
from ticscope.sources.warehouse import Snapshot, Warehouse
from ticscope.streaming.batches import compacting

_RUN_FEED = "upload runs"

# Maps each run summary column to the table whose rows it counts.
SUMMARY_COUNTS = {
    "users": "volunteers",
    "players": "players",
    "maps": "game_maps",
    "games": "games",
    "participants": "participants",
    "samples": "telemetry",
}


def merge_upload_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Validate unprocessed files, and merge the accepted ones into the model as one batch.

    Files are left in place and tracked by their path relative to ``folder``, so a corrected file
    needs a new name. Each file's run number, verdict and first invalid line are written to
    ``merged_files`` in the same transaction as its rows. Returns one row with this run's counts of
    accepted files, rejected files and rejected rows, and the resulting table sizes. Nothing
    changes if there are no new files.
    """
    with warehouse.change() as change, compacting(change):
        run_no, files = change.progress.get(_RUN_FEED, 0) + 1, list_uploads(
            warehouse.spark, folder
        )
        if MERGED_FILES in change:
            files = files.join(change.read(MERGED_FILES), "file_name", "left_anti")
        # Safe to collect: Spark needs the full file listing in memory to plan a read, and this is a subset.
        if new_files := dict(files.select("location", "length").collect()):
            change.claim(_RUN_FEED, run_no)
            lines = read_uploads(
                warehouse.spark,
                folder,
                only=list(new_files),
                length=sum(new_files.values()),
            )
            change.append(
                {
                    MERGED_FILES: validate_files(lines).withColumn(
                        "run_no", F.lit(run_no)
                    )
                }
            )
            accepted_rows = select_accepted_rows(
                lines, change.last_appended(MERGED_FILES), [ACCEPTED]
            )
            merge_staging(change, accepted_rows, _batch_name(run_no))
    return _build_run_summary(change, run_no)


def _batch_name(run_no: int) -> str:
    return f"upload run {run_no}"


def _build_run_summary(snapshot: Snapshot, run_no: int) -> DataFrame:
    counts = [
        row_counts(
            {column: snapshot.model[table] for column, table in SUMMARY_COUNTS.items()}
        )
    ]
    if MERGED_FILES in snapshot:
        files = snapshot.read(MERGED_FILES).where(F.col("run_no") == run_no)
        is_accepted = F.col("verdict") == ACCEPTED
        rejected_games = snapshot.read(MERGED_GAMES).where(
            (F.col("batch") == _batch_name(run_no)) & (F.col("status") != MERGED)
        )
        counts.append(
            row_counts(
                {
                    "files_accepted": files.where(is_accepted),
                    "files_refused": files.where(~is_accepted),
                }
            )
        )
        counts.append(
            rejected_games.select(
                F.lit("rows_refused").alias("table_name"),
                F.sum("samples").alias("rows"),
            )
        )
    columns = ["files_accepted", "files_refused", "rows_refused", *SUMMARY_COUNTS]
    return (
        union_all(counts).groupBy().pivot("table_name", columns).sum("rows").fillna(0)
    )
