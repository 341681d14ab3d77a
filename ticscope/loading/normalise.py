"""Normalisation of flat, valid staging rows into the model's game tables.

Ids are derived from natural keys, so tables are built independently and samples reference their
session without a join. Strings are compared as is: case, whitespace and Unicode form all matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.keys import content_hash, deterministic_id
from ticscope.loading.staging import LINE_KEY, filter_valid_rows, with_source_location
from ticscope.operators.constraints import apply_defaults
from ticscope.operators.relational import replicate_rows
from ticscope.schema import GAME_TABLES, SAMPLE_COLUMNS, STAGING, TEXT, TIME
from ticscope.session import materialize
from ticscope.sources.tables import open_model, read_table

MAP_KEY = ["episode", "map_code"]
SESSION_KEY = ["player_name", *MAP_KEY]

# Staging has no map dimensions, so every new map gets this nominal width and length.
NOMINAL_MAP_SIZE = 250


def _player_id(name_column: str) -> Column:
    return deterministic_id("player", name_column)


def _map_id() -> Column:
    return deterministic_id("map", *MAP_KEY)


def _participant_id(scope: str) -> Column:
    return deterministic_id("participant", F.lit(scope), *SESSION_KEY)


def build_users(staging: DataFrame) -> DataFrame:
    """Build one volunteer per player name. Assumes consent was given before any gameplay was logged."""
    names = staging.select(F.col("player_name").alias("user_name")).distinct()
    return names.withColumns(
        {
            "id": deterministic_id("user", "user_name"),
            "user_genre": F.lit(None).cast(TEXT),
            "user_level_of_exp": F.lit(None).cast(TEXT),
            "consent_given": F.lit(True),
        }
    )


def build_players(users: DataFrame) -> DataFrame:
    """Add one player profile per volunteer, using the user name as the player name."""
    return users.withColumns(
        {
            "player_id": _player_id("user_name"),
            "user_id": F.col("id"),
            "player_name": F.col("user_name"),
        }
    )


def build_maps(staging: DataFrame, titles: DataFrame) -> DataFrame:
    """Build one map per episode and code, named with the minimum ``map_name`` for that code in ``titles``.

    The name falls back to the map code if there is no title.
    """
    title_lookup = titles.groupBy("map_code").agg(F.min("map_name").alias("title"))
    return (
        staging.select(*MAP_KEY)
        .distinct()
        .join(title_lookup, "map_code", "left")
        .select(
            _map_id().alias("id_map"),
            *MAP_KEY,
            F.coalesce("title", "map_code").alias("map_name"),
            F.lit(NOMINAL_MAP_SIZE).alias("wide"),
            F.lit(NOMINAL_MAP_SIZE).alias("length"),
        )
    )


def build_sectors(staging: DataFrame) -> DataFrame:
    """Build one sector per map and area label, using the logged label rather than deriving it from positions."""
    return (
        staging.select(*MAP_KEY, F.col("celda_250").alias("sector_code"))
        .distinct()
        .select(
            deterministic_id("sector", *MAP_KEY, "sector_code").alias("sector_id"),
            _map_id().alias("map_id"),
            "*",
        )
    )


def build_sessions(staging: DataFrame, scope: str = "") -> DataFrame:
    """Build one finished game and one participant per player and map, combining all runs of that map.

    Each row has the columns of both ``games`` and ``participants``. Sessions built with different
    ``scope`` values get different ids.
    """
    sessions = staging.select(*SESSION_KEY).distinct()
    return sessions.withColumns(
        {
            "game_id": deterministic_id("game", F.lit(scope), *SESSION_KEY),
            "participant_id": _participant_id(scope),
            "player_id": _player_id("player_name"),
            "map_id": _map_id(),
            "state": F.lit("finished"),
            "end_timestamp": F.lit(None).cast(TIME),
            "leave_time": F.lit(None).cast(TIME),
        }
    )


def build_telemetry(
    staging: DataFrame, scope: str = "", delivery: str = ""
) -> DataFrame:
    """Convert each staging row to a sample with a unique id and its session's participant id.

    Rows with source file and line columns are keyed on those, without a shuffle. Otherwise the
    key is a content hash and a copy number; duplicates are counted and then expanded again,
    since numbering them with a window function would send them all to one task. Use a distinct
    ``delivery`` name for each load into the same sessions, so a row sent twice yields two samples.
    """
    if set(LINE_KEY) <= set(staging.columns):
        rows, key_columns = staging, LINE_KEY
    else:
        hash_columns = {
            f"content_{seed}": content_hash(seed, "celda_250", *SAMPLE_COLUMNS)
            for seed in (1, 2)
        }
        deduplicated = (
            staging.withColumns(hash_columns)
            .groupBy(*SESSION_KEY, *hash_columns)
            .agg(
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in SAMPLE_COLUMNS),
            )
        )
        rows = replicate_rows(deduplicated, "copies", "copy_no")
        key_columns = [*hash_columns, "copy_no"]
    return rows.select(
        deterministic_id(
            "sample", F.lit(scope), F.lit(delivery), *SESSION_KEY, *key_columns
        ).alias("tel_id"),
        _participant_id(scope).alias("participant_id"),
        *SESSION_KEY,
        *SAMPLE_COLUMNS,
    )


def count_sector_visits(staging: DataFrame) -> DataFrame:
    """Count samples per session and area label, checkpointed so that all the small tables share one scan."""
    return materialize(
        staging.groupBy(*SESSION_KEY, "celda_250").agg(F.count("*").alias("samples"))
    )


def conform_game_tables(
    tables: dict[str, DataFrame], loaded_at: datetime
) -> dict[str, DataFrame]:
    """Select the declared columns of each of the seven game tables and apply their defaults."""
    return {
        table.name: apply_defaults(tables[table.name], table, loaded_at)
        for table in GAME_TABLES
    }


def normalise(
    samples: DataFrame, visits: DataFrame, titles: DataFrame, loaded_at: datetime
) -> dict[str, DataFrame]:
    """Build the seven game tables from the ``build_telemetry`` and ``count_sector_visits`` output for the same rows."""
    users = build_users(visits)
    sessions = build_sessions(visits)
    return conform_game_tables(
        {
            "volunteers": users,
            "players": build_players(users),
            "game_maps": build_maps(visits, titles),
            "sectors": build_sectors(visits),
            "games": sessions,
            "participants": sessions,
            "telemetry": samples,
        },
        loaded_at,
    )


def _read_valid_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_rows(with_source_location(read_table(spark, folder, STAGING)))


def run_build_users_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the volunteer and player profile that would be created for each player name in staging."""
    return build_players(build_users(_read_valid_staging_rows(spark, folder))).select(
        "player_name",
        "player_id",
        "user_id",
        "user_name",
        "user_genre",
        "user_level_of_exp",
        "consent_given",
    )


def run_build_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maps found in staging, with titles from the stored catalogue."""
    return build_maps(
        _read_valid_staging_rows(spark, folder), open_model(spark, folder).game_maps
    )


def run_build_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each map's sectors, built from the area labels in staging."""
    return build_sectors(_read_valid_staging_rows(spark, folder))


def run_build_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the game and participant for each player and map in staging."""
    return build_sessions(_read_valid_staging_rows(spark, folder))


def run_build_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid staging rows as samples, each with a sample id and participant id."""
    return build_telemetry(_read_valid_staging_rows(spark, folder))
