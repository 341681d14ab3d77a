"""End-to-end study pipeline, from uploaded files and submitted scores to published reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.loading.core import load_core
from ticscope.loading.questionnaires import (
    ensure_answer_sheets,
    register_questionnaires,
)
from ticscope.loading.scores import load_scores
from ticscope.loading.staging import ACCEPTED, parse_stored_uploads, stage_uploads
from ticscope.operators.constraints import utc_now
from ticscope.plans import links
from ticscope.plans.publishing import publish_reports, register_views
from ticscope.plans.reports import Reports
from ticscope.schema import ITEMS, MAIN_QUESTIONNAIRE, SCORE_FEED, STAGING
from ticscope.sources.tables import open_model, open_target, read_table
from ticscope.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyInputs:
    """Inputs to the study pipeline.

    ``uploads`` parses the uploaded lines and is not called if a resumed run has already staged them.
    ``definitions`` holds the questionnaire that the submitted ``scores`` belong to.
    """

    uploads: Callable[[], DataFrame]
    scores: DataFrame
    map_titles: DataFrame
    definitions: DataFrame
    questionnaire: str = MAIN_QUESTIONNAIRE


def run_study_pipeline(
    inputs: StudyInputs, warehouse: Warehouse, run_name: str | None = None
) -> Reports:
    """Stage the accepted uploads, rebuild the model, load the questionnaire scores and publish the reports.

    Each stage commits atomically, and the first failure aborts the run. Game data and scores
    are updated in the same transaction, so readers never see answer sheets that are cleared but
    not yet reloaded. Reruns are idempotent; reusing a ``run_name`` skips the load stages that
    have already completed.
    """
    loaded_at = utc_now()

    def stage_accepted_uploads(txn: Transaction) -> None:
        stage_uploads(txn, inputs.uploads(), admit=[ACCEPTED])

    def load_model(txn: Transaction) -> None:
        load_core(txn, txn.read(STAGING.name), inputs.map_titles, loaded_at)
        register_questionnaires(
            txn,
            inputs.definitions.where(F.col("instrument_name") == inputs.questionnaire),
        )
        ensure_answer_sheets(txn, inputs.questionnaire, loaded_at)
        load_scores(txn, inputs.scores, loaded_at)

    stages: list[tuple[str, Callable[[Transaction], None]]] = [
        ("Staging the uploads", stage_accepted_uploads),
        ("Loading the model", load_model),
    ]
    for stage_index, (description, run_stage) in enumerate(stages):
        with warehouse.change() as txn:
            if run_name is None or txn.claim(f"study run {run_name}", stage_index):
                log.info(description)
                run_stage(txn)
    log.info("Publishing the reports")
    with warehouse.change() as txn:
        reports = publish_reports(txn, txn.model)
    register_views(txn, reports)
    return reports


def player_overview(reports: Reports) -> DataFrame:
    """Return each player's session, sample and response counts, total distance and tics, and mean score."""
    model = reports.model
    player_totals = (
        links.with_player(reports.paths, model)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("samples").alias("samples"),
            F.sum("dist").alias("distancia_total"),
            F.sum("tics").alias("tics_totales"),
        )
    )
    metric_cols = [
        "sessions",
        "samples",
        "distancia_total",
        "tics_totales",
        "responses",
    ]
    return (
        model.players.join(player_totals, "player_id", "left")
        .join(
            links.score_totals(model.ux_responses, model.ux_answers), "user_id", "left"
        )
        .select(
            "player_name",
            *metric_cols,
            F.try_divide("score_sum", "scored").alias("ux_promedio"),
        )
        .fillna(0, metric_cols)
    )


def run_study_end_to_end(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    questionnaire: str = MAIN_QUESTIONNAIRE,
) -> DataFrame:
    """Run the full study pipeline from raw inputs and return an overview of every player."""
    inputs = StudyInputs(
        uploads=partial(parse_stored_uploads, spark, folder),
        scores=read_table(spark, folder, SCORE_FEED),
        map_titles=open_model(spark, folder).game_maps,
        definitions=read_table(spark, folder, ITEMS),
        questionnaire=questionnaire,
    )
    return player_overview(run_study_pipeline(inputs, open_target(spark, target)))
