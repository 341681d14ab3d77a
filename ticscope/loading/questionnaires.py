"""Questionnaire registration and answer sheet creation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.errors import UnknownQuestionnaireError
from ticscope.functions.keys import deterministic_id
from ticscope.model import Model, extract_instruments
from ticscope.operators.constraints import apply_defaults, satisfies_rules, utc_now
from ticscope.operators.relational import insert_if_absent
from ticscope.rules import Table
from ticscope.schema import ANSWERS, INSTRUMENTS, ITEMS, MAIN_QUESTIONNAIRE
from ticscope.session import materialize
from ticscope.sources.tables import open_target, read_table
from ticscope.sources.warehouse import Transaction

SHEET_KEY = ["user_id", "instrument_id"]
REGISTERED = "registered"


def sheet_id() -> Column:
    return deterministic_id("sheet", *SHEET_KEY)


def _any_row_violates_rules(table: Table, *columns: str) -> Column:
    return F.bool_or(
        ~satisfies_rules(
            [rule for rule in table.rules if not columns or rule.column in columns]
        )
    )


def validate_questionnaires(definitions: DataFrame, model: Model) -> DataFrame:
    """Return the ``status`` of each questionnaire in ``definitions``: its first failed check, or ``registered``.

    - ``inconsistent``: its items have conflicting values in the questionnaire-level columns.
    - ``name_too_long``: its name exceeds the length limit.
    - ``name_taken``: a stored questionnaire has the same name, or another new one does (both are rejected).
    - ``bad_scale``: the scale minimum is not below the maximum.
    - ``bad_item``: an item violates a row-level rule or has a duplicate position.
    """
    name_columns = ["instrument_id", "instrument_name"]
    all_names = definitions.select(*name_columns).unionByName(
        model.ux_items.select(*name_columns)
    )
    name_counts = all_names.distinct().groupBy("instrument_name").count()
    instrument_struct = F.struct(*INSTRUMENTS.columns)
    status = (
        F.when(F.min(instrument_struct) != F.max(instrument_struct), "inconsistent")
        .when(_any_row_violates_rules(INSTRUMENTS, "instrument_name"), "name_too_long")
        .when(F.max("count") > 1, "name_taken")
        .when(_any_row_violates_rules(INSTRUMENTS, "scale_min"), "bad_scale")
        .when(
            _any_row_violates_rules(ITEMS)
            | (F.count_distinct("item_pos") < F.count("*")),
            "bad_item",
        )
        .otherwise(REGISTERED)
    )
    return (
        definitions.join(name_counts, "instrument_name", "left")
        .groupBy("instrument_id")
        .agg(status.alias("status"))
    )


def register_questionnaires(txn: Transaction, definitions: DataFrame) -> DataFrame:
    """Insert each valid questionnaire with all its items, leaving existing questionnaires unchanged.

    ``definitions`` has the ``ux_items`` schema. Returns each questionnaire's status and its
    stored item and subscale counts after the insert.
    """
    model = txn.model
    statuses = materialize(validate_questionnaires(definitions, model))
    to_insert = statuses.where(F.col("status") == REGISTERED).join(
        model.ux_instruments, "instrument_id", "left_anti"
    )
    items = definitions.join(to_insert, "instrument_id", "left_semi").select(
        *ITEMS.columns
    )
    instruments = insert_if_absent(
        model.ux_instruments, extract_instruments(items), ["instrument_id"]
    )
    txn.clear(INSTRUMENTS.name)
    txn.append({INSTRUMENTS.name: instruments, ITEMS.name: items})
    return (
        statuses.join(txn.model.ux_items, "instrument_id", "left")
        .groupBy("instrument_id", "status")
        .agg(
            F.count("item_id").alias("items_stored"),
            F.count_distinct("subscale").alias("subscales_stored"),
        )
    )


def summarise_stored_sheets(model: Model) -> DataFrame:
    """Return the ``sheets`` count and lowest sheet id (the active sheet) per volunteer and questionnaire."""
    return model.ux_answers.groupBy(*SHEET_KEY).agg(
        F.min("answer_id").alias("stored_answer_id"), F.count("*").alias("sheets")
    )


def ensure_answer_sheets(
    txn: Transaction, questionnaire: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Create an answer sheet for ``questionnaire`` for every consenting volunteer who does not have one.

    Returns one row per volunteer with a ``created`` flag and the id of the existing sheet, if any.
    """
    model = txn.model
    items = model.ux_items.where(F.col("instrument_name") == questionnaire)
    if items.isEmpty():
        raise UnknownQuestionnaireError(
            f"Register the questionnaire {questionnaire!r} first"
        )
    instrument_ids = items.agg(F.collect_set("instrument_id")).scalar()
    required_sheets = model.volunteers.where("consent_given").select(
        F.col("id").alias("user_id"), F.explode(instrument_ids).alias("instrument_id")
    )
    sheets = materialize(
        required_sheets.join(summarise_stored_sheets(model), SHEET_KEY, "left").select(
            *SHEET_KEY,
            F.col("sheets").isNull().alias("created"),
            "stored_answer_id",
            F.coalesce("sheets", F.lit(1)).alias("sheets"),
        )
    )
    new_sheets = sheets.where("created").withColumn("answer_id", sheet_id())
    txn.append(
        {ANSWERS.name: apply_defaults(new_sheets, ANSWERS, loaded_at or utc_now())}
    )
    return sheets


def run_questionnaire_register(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Register the valid questionnaire definitions and report a rejection reason for each invalid one."""
    with open_target(spark, target).change() as txn:
        return register_questionnaires(txn, read_table(spark, folder, ITEMS))


def run_answer_sheets_ensure(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    questionnaire: str = MAIN_QUESTIONNAIRE,
) -> DataFrame:
    """Find or create each consenting volunteer's answer sheet for a questionnaire."""
    with open_target(spark, target, start_from=folder).change() as txn:
        return ensure_answer_sheets(txn, questionnaire)
