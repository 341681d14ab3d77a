"""Default map titles and questionnaire, used unless a study provides its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.keys import deterministic_id
from ticscope.schema import ITEMS

# The titles of the stock levels, by map code.
DEFAULT_MAP_TITLES = {
    "E1M2": "Nuclear Plant",
    "E1M5": "Phobos Lab",
    "E2M1": "Deimos Anomaly",
    "E2M2": "Containment Area",
    "E3M1": "Hell Keep",
    "E3M2": "Slough of Despair",
    "E3M5": "Unholy Cathedral",
    "E4M1": "Hell Beneath",
}

# Nine ordered (subscale, statement) items covering the three needs of the Basic Needs in Games Scale.
DEFAULT_QUESTIONNAIRE = "BANGS"
DEFAULT_ITEMS = (
    ("Autonomy", "I could approach the game in whatever way I liked."),
    ("Autonomy", "I felt pushed along one path that I had not picked. (R)"),
    ("Autonomy", "I made choices that mattered to how the game went."),
    ("Competence", "I handled what the game threw at me."),
    ("Competence", "I felt that I am good at this game."),
    ("Competence", "I came away feeling that I had achieved something."),
    ("Relatedness", "I felt close to the people I played with."),
    ("Relatedness", "I felt that other players noticed what I did."),
    ("Relatedness", "I felt part of a group while I played."),
)


def build_default_map_titles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(DEFAULT_MAP_TITLES.items()), "map_code string, map_name string"
    )


def instrument_id(name: str) -> Column:
    return deterministic_id("instrument", F.lit(name))


def define_questionnaire(
    spark: SparkSession,
    name: str,
    items: Sequence[tuple[str | None, str]],
    scale: tuple[int, int],
    version: str | None = None,
    description: str | None = None,
) -> DataFrame:
    """Build a questionnaire for registration from ordered ``(subscale, text)`` items.

    Mark a reverse-worded item by ending its text with ``(R)``.
    """
    rows = [
        (name, version, description, *scale, position, text, subscale)
        for position, (subscale, text) in enumerate(items, 1)
    ]
    items_df = spark.createDataFrame(rows, ITEMS.schema[2:])
    ids = {
        "item_id": deterministic_id("item", F.lit(name), "item_pos"),
        "instrument_id": instrument_id(name),
    }
    return items_df.withColumns(ids).select(*ITEMS.columns)


def build_default_questionnaire(spark: SparkSession) -> DataFrame:
    return define_questionnaire(
        spark,
        DEFAULT_QUESTIONNAIRE,
        DEFAULT_ITEMS,
        (1, 5),
        "1.0",
        "Basic Needs in Games Scale",
    )
