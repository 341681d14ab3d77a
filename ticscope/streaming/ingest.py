"""Streaming ingestion of staging rows, telemetry samples and score submissions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import LoadRefusedError
from ticscope.functions.numbers import rounded_ratio
from ticscope.loading.normalise import (
    SESSION_KEY,
    build_telemetry,
    normalise,
    count_sector_visits,
)
from ticscope.loading.scores import (
    QUESTION_KEY,
    get_earliest_submissions,
    match_submissions,
    filter_rejected_submissions,
)
from ticscope.loading.staging import (
    QUARANTINE,
    filter_valid_rows,
    filter_invalid_rows,
    with_source_location,
)
from ticscope.model import Model
from ticscope.operators.constraints import utc_now
from ticscope.operators.relational import first_per_group
from ticscope.operators.sequences import clock_slice
from ticscope.operators.sieves import split_duplicate_candidates
from ticscope.operators.trajectories import tic_spans
from ticscope.plans import links
from ticscope.schema import GAME_TABLES, MODEL_TABLES, SCORE_FEED, STAGING, TELEMETRY
from ticscope.session import materialize
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction, Snapshot
from ticscope.streaming.batches import (
    BATCH_COLUMN,
    HistoryTable,
    KeyedTable,
    process_available,
    read_stream,
    append_batch,
)

SECTOR_VISITS = "session_sectors"
UNIQUE_SAMPLES = KeyedTable("unique_samples", ["participant_id", "tic"])
SAMPLE_HISTORY = HistoryTable(UNIQUE_SAMPLES.name, ["participant_id", "period"])
LIVE_INVALID_SCORES = "live_scores_unusable"
LIVE_RESPONSES = KeyedTable("live_responses", QUESTION_KEY)
LIVE_UX_SUMMARY = KeyedTable("live_ux_summary", ["user_id", "subscale"])


def load_staging_batch(
    change: Transaction, staging: DataFrame, batch: int, titles: DataFrame
) -> None:
    """Append a batch's valid rows as samples, along with any new users, players, maps, sectors and sessions.

    IDs are derived from natural keys, so a session keeps the same ID across batches. Existing rows
    with different IDs would not be matched, so the stream must start on an empty model.
    """
    existing_model = change.model
    valid_df = filter_valid_rows(staging)
    if batch == 0 and any(table.name in change for table in GAME_TABLES):
        raise LoadRefusedError(
            f"{change.root} has game tables already; merge batches into those instead"
        )
    sector_visits_df = count_sector_visits(valid_df)
    tables = normalise(
        build_telemetry(valid_df, delivery=f"batch {batch}"),
        sector_visits_df,
        titles,
        utc_now(),
    )
    for name in tables.keys() - {TELEMETRY.name}:
        tables[name] = tables[name].join(
            existing_model[name], MODEL_TABLES[name].primary_key, "left_anti"
        )
    change.append(
        {
            **tables,
            QUARANTINE: filter_invalid_rows(staging),
            SECTOR_VISITS: sector_visits_df,
        }
    )


def loaded_sessions(snapshot: Snapshot) -> DataFrame:
    """Return the sample count, first and last tic, and distinct sector count for each stored session."""
    model = snapshot.model
    sector_counts_df = (
        snapshot.read(SECTOR_VISITS)
        .groupBy(*SESSION_KEY)
        .agg(F.count_distinct("celda_250").alias("sectors"))
    )
    return (
        links.with_map(tic_spans(model.telemetry), model)
        .join(model.players, "player_id")
        .join(links.map_catalogue(model), "map_id")
        .join(sector_counts_df, SESSION_KEY)
        .select(*SESSION_KEY, "samples", "first_tic", "last_tic", "sectors")
    )


def dedup_sample_batch(change: Transaction, samples: DataFrame, batch: int) -> None:
    """Deduplicate samples by participant and tic, keeping the earliest registered and breaking ties by lowest ID.

    A row is written only if its key is new or it sorts before the stored row, so redelivery is idempotent.
    Samples that are not duplicate candidates are written without a sort or shuffle.
    """
    combined_df = SAMPLE_HISTORY.recall(
        change, samples.withColumn("period", clock_slice("tic")), batch
    )
    candidates_df, unique_df = split_duplicate_candidates(
        combined_df, UNIQUE_SAMPLES.key
    )
    deduped_df = unique_df.unionByName(
        first_per_group(
            candidates_df, UNIQUE_SAMPLES.key, ["registered_at", "tel_id", BATCH_COLUMN]
        )
    )
    append_batch(
        change,
        batch,
        {UNIQUE_SAMPLES.name: deduped_df.where(F.col(BATCH_COLUMN) == batch)},
    )


def merge_score_batch(
    change: Transaction, feed: DataFrame, batch: int, model: Model
) -> None:
    """Upsert responses and subscale means for the users with submissions in this batch.

    The earliest submission is kept, even if it arrives after a later one has been stored.
    """
    matched_df = materialize(match_submissions(feed, model))
    valid_df = matched_df.where("reason IS NULL").select(
        *QUESTION_KEY, "subscale", "score", "submitted_at"
    )
    if LIVE_RESPONSES.name in change:
        valid_df = valid_df.unionByName(
            LIVE_RESPONSES.current(change, among=valid_df.select("user_id").distinct())
        )
    responses_df = get_earliest_submissions(valid_df)
    rejected_df = filter_rejected_submissions(matched_df)
    append_batch(
        change,
        batch,
        {LIVE_RESPONSES.name: responses_df, LIVE_INVALID_SCORES: rejected_df},
    )
    subscale_means_df = (
        change.last_appended(LIVE_RESPONSES.name)
        .groupBy(*LIVE_UX_SUMMARY.key)
        .agg(
            F.count("*").alias("items"),
            rounded_ratio(F.sum("score"), F.count("*"), 2).alias("puntaje_medio"),
        )
    )
    append_batch(change, batch, {LIVE_UX_SUMMARY.name: subscale_means_df})


def run_stream_staging_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load new staging rows into the model and return a summary of the stored sessions."""
    stream_df = with_source_location(read_stream(spark, folder, STAGING))
    batch_fn = partial(load_staging_batch, titles=open_model(spark, folder).game_maps)
    return loaded_sessions(
        process_available(
            stream_df, open_target(spark, target), "staging_load", batch_fn
        )
    )


def run_stream_sample_dedup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate new samples and return the updated table, with one row per participant and tic."""
    stream_df = read_stream(spark, folder, TELEMETRY)
    state_tables = [UNIQUE_SAMPLES, SAMPLE_HISTORY.index]
    snapshot = process_available(
        stream_df,
        open_target(spark, target),
        "sample_dedup",
        dedup_sample_batch,
        state_tables,
    )
    return UNIQUE_SAMPLES.current(snapshot).select(
        "participant_id", "tic", "tel_id", "pos_x", "pos_y", "registered_at"
    )


def run_stream_score_merge(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge new score submissions and return the subscale means for every user."""
    batch_fn = partial(merge_score_batch, model=open_model(spark, folder))
    stream_df = read_stream(spark, folder, SCORE_FEED)
    state_tables = [LIVE_RESPONSES, LIVE_UX_SUMMARY]
    return LIVE_UX_SUMMARY.current(
        process_available(
            stream_df, open_target(spark, target), "score_merge", batch_fn, state_tables
        )
    )
