"""Insert-only load of submitted questionnaire scores. Only the first answer to each question is kept."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.keys import deterministic_id
from ticscope.loading.questionnaires import SHEET_KEY, sheet_id, summarise_stored_sheets
from ticscope.model import Model
from ticscope.operators.constraints import apply_defaults, utc_now
from ticscope.operators.relational import first_per_group, join_aggregated
from ticscope.schema import ANSWERS, RESPONSES, SCORE_FEED
from ticscope.session import materialize
from ticscope.sources.tables import open_target, read_table
from ticscope.sources.warehouse import Transaction

REJECTED_SCORES = "ux_scores_unusable"
QUESTION_KEY = ["user_id", "item_id"]


def match_submissions(feed: DataFrame, model: Model) -> DataFrame:
    """Join each submission to its volunteer and item, and add a rejection ``reason`` (null if valid).

    Names must match exactly. If several rows match, the one with the lowest id is used.
    """
    volunteers = (
        model.volunteers.where("consent_given")
        .groupBy("user_name")
        .agg(F.min("id").alias("user_id"))
    )
    item_join_keys = ["instrument_name", "item_pos"]
    items = first_per_group(
        model.ux_items.select(*item_join_keys, "item_id", "instrument_id", "subscale"),
        item_join_keys,
        ["item_id"],
    )
    reason = (
        F.when(F.col("score").isNull(), "no_score")
        .when(F.col("user_id").isNull(), "no_consenting_volunteer")
        .when(F.col("item_id").isNull(), "unknown_item")
    )
    return (
        join_aggregated(feed, volunteers, ["user_name"], "left")
        .join(items, item_join_keys, "left")
        .withColumn("reason", reason)
    )


def filter_rejected_submissions(matched: DataFrame) -> DataFrame:
    """Return the rejected rows from ``match_submissions`` with their original feed columns and ``reason``."""
    return matched.where("reason IS NOT NULL").select(*SCORE_FEED.columns, "reason")


def get_earliest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the earliest submission per volunteer and item. Null timestamps sort last; the lower score breaks ties."""
    return first_per_group(
        submissions, QUESTION_KEY, [F.asc_nulls_last("submitted_at"), "score"]
    )


def load_scores(
    txn: Transaction, feed: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Insert the earliest submission for each unanswered question, creating answer sheets as needed.

    Scores are stored as submitted, without reverse scoring or enforcing the scale's range. Rejected
    rows overwrite those of the previous load in ``ux_scores_unusable``. Returns the inserted responses.
    """
    model = txn.model
    loaded_at = loaded_at or utc_now()
    matched = match_submissions(feed, model)
    existing_keys = model.ux_responses.select("answer_id", "item_id").distinct()
    to_insert = materialize(
        get_earliest_submissions(
            matched.where("reason IS NULL").select(
                *SHEET_KEY, "item_id", "score", "submitted_at"
            )
        )
        .join(summarise_stored_sheets(model), SHEET_KEY, "left")
        .withColumns(
            {
                "new_sheet": F.col("sheets").isNull(),
                "answer_id": F.coalesce("stored_answer_id", sheet_id()),
            }
        )
        .join(existing_keys, ["answer_id", "item_id"], "left_anti")
    )
    new_sheets = to_insert.where("new_sheet").select("answer_id", *SHEET_KEY).distinct()
    responses = to_insert.withColumn(
        "response_item_id", deterministic_id("response", "answer_id", "item_id")
    )
    txn.clear(REJECTED_SCORES)
    txn.append(
        {
            ANSWERS.name: apply_defaults(new_sheets, ANSWERS, loaded_at),
            RESPONSES.name: apply_defaults(responses, RESPONSES, loaded_at),
            REJECTED_SCORES: filter_rejected_submissions(matched),
        }
    )
    return to_insert.select("user_id", "item_id", "score", "new_sheet")


def run_survey_scores_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge submitted scores into the stored responses without overwriting any, and return the inserted rows."""
    with open_target(spark, target, start_from=folder).change() as txn:
        return load_scores(txn, read_table(spark, folder, SCORE_FEED))
