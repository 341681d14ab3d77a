"""Survey forms listing each player's unanswered questions with their full text."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.loading.catalogue import (
    DEFAULT_QUESTIONNAIRE,
    instrument_id,
    build_default_questionnaire,
)
from ticscope.loading.questionnaires import register_questionnaires
from ticscope.model import Model
from ticscope.operators.relational import first_per_group, union_all
from ticscope.plans import links
from ticscope.schema import MAIN_QUESTIONNAIRE
from ticscope.sources.layouts import clustered
from ticscope.sources.tables import open_target

log = logging.getLogger(__name__)

FORMS = "survey_forms"
BUILT_IN = "built_in"

FORM_ORDER = ["user_id", "questionnaire", "item_pos"]
_ITEM_DISPLAY_COLUMNS = ["subscale", "scale_min", "scale_max", "item_text"]


def find_unanswered_questions(
    model: Model, item_filters: Mapping[str, Column]
) -> DataFrame:
    """Return one row per unanswered question for each consenting volunteer who has played.

    A question is unanswered if none of the volunteer's answer sheets has a score for it.
    ``item_filters`` maps each questionnaire label to the predicate that selects its items. Items are
    deduplicated by questionnaire and position, keeping the lowest id.
    """
    labelled_items = union_all(
        model.ux_items.where(condition).withColumn("questionnaire", F.lit(label))
        for label, condition in item_filters.items()
    )
    deduplicated_items = first_per_group(labelled_items, FORM_ORDER[1:], ["item_id"])
    form_template = deduplicated_items.agg(
        F.collect_list(F.struct("item_id", *FORM_ORDER[1:], *_ITEM_DISPLAY_COLUMNS))
    ).scalar()
    active_players = model.players.join(
        model.participants.select("player_id").distinct(), "player_id"
    )
    volunteers = links.consenting_volunteers(model).join(
        active_players.select("user_id").distinct(), "user_id"
    )
    scored_responses = (
        model.ux_responses.where("score IS NOT NULL")
        .select("answer_id", "item_id")
        .distinct()
    )
    answered_items = (
        scored_responses.join(model.ux_answers, "answer_id")
        .select("user_id", "item_id")
        .distinct()
    )
    questions = volunteers.select("user_id", F.inline(form_template))
    return questions.join(answered_items, ["user_id", "item_id"], "left_anti").select(
        *FORM_ORDER, *_ITEM_DISPLAY_COLUMNS
    )


def run_survey_outstanding_forms(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    questionnaire: str = MAIN_QUESTIONNAIRE,
) -> DataFrame:
    """Write each active volunteer's unanswered questions from the given and built-in questionnaires, in order."""
    with open_target(spark, target, start_from=folder).change() as transaction:
        default_items = build_default_questionnaire(spark)
        registration, model = (
            register_questionnaires(transaction, default_items).first(),
            transaction.model,
        )
        if not registration.items_stored:
            log.warning(
                "The built-in questionnaire is asked, but could not be registered: %s",
                registration.status,
            )
            model = model.replace(ux_items=model.ux_items.unionByName(default_items))
        item_filters = {
            questionnaire: F.col("instrument_name") == questionnaire,
            BUILT_IN: F.col("instrument_id") == instrument_id(DEFAULT_QUESTIONNAIRE),
        }
        transaction.replace(
            {
                FORMS: clustered(
                    find_unanswered_questions(model, item_filters), FORM_ORDER
                )
            }
        )
    return transaction.read(FORMS)
