"""Table definitions for the study: three raw inputs and the stored model.

The gameplay hierarchy is ``game_maps -> games -> participants -> telemetry`` and the questionnaire
hierarchy is ``ux_instruments -> ux_answers -> ux_responses``. The two join on ``players.user_id``.
Spanish column names from the game's logger are preserved: ``celda`` is a
cell, ``angulo`` the heading, ``salud`` health, ``armadura`` armour and ``municion`` ammunition.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from ticscope.rules import (
    ForeignKey,
    Rule,
    Table,
    check,
    requires_consent,
    max_length,
    one_of,
    required,
)

TICS_PER_SECOND = 35
CELL_SIZE = 250
MAIN_QUESTIONNAIRE = "NEEDS9"
MAIN_SCALE = (1, 5)
MAX_LABEL_LENGTH = 64

# The values allowed in the three enumerated columns.
GENRES = ("male", "female", "non_binary", "prefer_not_to_say")
EXPERIENCE_LEVELS = ("beginner", "intermediate", "advanced", "expert")
GAME_STATES = ("active", "finished", "abandoned")

TEXT = StringType()
INT = IntegerType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _within_grid_bounds(column: str) -> Rule:
    """Build a rule requiring a coordinate's cell index to fit in 32 bits, which also rejects NaN and infinity."""
    return check(
        column, f"/ {CELL_SIZE} >= {-(2**31)} AND {column} / {CELL_SIZE} < {2**31}"
    )


SAMPLE_COLUMNS = {
    "tic": INT,
    "pos_x": DOUBLE,
    "pos_y": DOUBLE,
    "pos_z": DOUBLE,
    "angulo": DOUBLE,
    "momentum_x": DOUBLE,
    "momentum_y": DOUBLE,
    "momentum_z": DOUBLE,
    "fov": DOUBLE,
    "salud": INT,
    "armadura": INT,
    "municion": INT,
}

_SAMPLE_RULES = (
    *required("tic", "pos_x", "pos_y", "pos_z"),
    check("tic", "> 0"),
    _within_grid_bounds("pos_x"),
    _within_grid_bounds("pos_y"),
    check("angulo", ">= 0 AND angulo < 360"),
    check("salud", "BETWEEN 0 AND 200"),
    check("armadura", "BETWEEN 0 AND 200"),
    check("municion", "BETWEEN 0 AND 999"),
)

UPLOAD_LINES = Table(
    "telemetry_csv", {"file_name": TEXT, "line_no": LongType(), "line_text": TEXT}
)

STAGING = Table(
    "raw_telemetry",
    {
        "player_name": TEXT,
        "episode": INT,
        "map_code": TEXT,
        "celda_250": TEXT,
        **SAMPLE_COLUMNS,
    },
    rules=(
        *required("player_name", "episode", "map_code", "celda_250"),
        check("episode", "> 0"),
        *_SAMPLE_RULES,
    ),
    defaults={"pos_z": 0.0},
)

SCORE_FEED = Table(
    "ux_score_feed",
    {
        "user_name": TEXT,
        "instrument_name": TEXT,
        "item_pos": INT,
        "score": INT,
        "submitted_at": TIME,
    },
)

VOLUNTEERS = Table(
    "volunteers",
    {
        "id": TEXT,
        "user_name": TEXT,
        "user_genre": TEXT,
        "user_level_of_exp": TEXT,
        "time_of_creation": TIME,
        "consent_given": BooleanType(),
    },
    primary_key="id",
    rules=(
        *required("id", "user_name", "time_of_creation", "consent_given"),
        requires_consent("consent_given"),
        one_of("user_genre", GENRES),
        one_of("user_level_of_exp", EXPERIENCE_LEVELS),
    ),
    unique=(("user_name",),),
    defaults={"consent_given": False},
    load_time="time_of_creation",
)

PLAYERS = Table(
    "players",
    {"player_id": TEXT, "user_id": TEXT, "player_name": TEXT},
    primary_key="player_id",
    rules=required("player_id", "user_id", "player_name"),
    unique=(("user_id",), ("player_name",)),
    foreign_keys=(ForeignKey("user_id", "volunteers", cascade=True),),
)

MAPS = Table(
    "game_maps",
    {
        "id_map": TEXT,
        "episode": INT,
        "map_code": TEXT,
        "map_name": TEXT,
        "wide": INT,
        "length": INT,
    },
    primary_key="id_map",
    rules=(
        *required("id_map", "episode"),
        check("episode", "> 0"),
        check("wide", "> 0"),
        check("length", "> 0"),
    ),
    unique=(("episode", "map_code"),),
)

SECTORS = Table(
    "sectors",
    {"sector_id": TEXT, "map_id": TEXT, "sector_code": TEXT, "descri": TEXT},
    primary_key="sector_id",
    rules=required("sector_id", "map_id", "sector_code"),
    unique=(("map_id", "sector_code"),),
    foreign_keys=(ForeignKey("map_id", "game_maps"),),
)

GAMES = Table(
    "games",
    {
        "game_id": TEXT,
        "map_id": TEXT,
        "state": TEXT,
        "start_timestamp": TIME,
        "end_timestamp": TIME,
    },
    primary_key="game_id",
    rules=(
        *required("game_id", "map_id", "state", "start_timestamp"),
        one_of("state", GAME_STATES),
        check("end_timestamp", "> start_timestamp"),
    ),
    foreign_keys=(ForeignKey("map_id", "game_maps"),),
    defaults={"state": "active"},
    load_time="start_timestamp",
)

PARTICIPANTS = Table(
    "participants",
    {
        "participant_id": TEXT,
        "game_id": TEXT,
        "player_id": TEXT,
        "join_time": TIME,
        "leave_time": TIME,
    },
    primary_key="participant_id",
    rules=required("participant_id", "game_id", "player_id", "join_time"),
    unique=(("game_id", "player_id"),),
    foreign_keys=(
        ForeignKey("game_id", "games", cascade=True),
        ForeignKey("player_id", "players"),
    ),
    load_time="join_time",
)

TELEMETRY = Table(
    "telemetry",
    {"tel_id": TEXT, "participant_id": TEXT, **SAMPLE_COLUMNS, "registered_at": TIME},
    primary_key="tel_id",
    rules=(*required("tel_id", "participant_id", "registered_at"), *_SAMPLE_RULES),
    foreign_keys=(ForeignKey("participant_id", "participants", cascade=True),),
    defaults={"pos_z": 0.0},
    load_time="registered_at",
)

INSTRUMENTS = Table(
    "ux_instruments",
    {
        "instrument_id": TEXT,
        "instrument_name": TEXT,
        "instrument_version": TEXT,
        "description": TEXT,
        "scale_min": INT,
        "scale_max": INT,
    },
    primary_key="instrument_id",
    rules=(
        *required("instrument_id", "instrument_name"),
        max_length("instrument_name", MAX_LABEL_LENGTH),
        check("scale_min", "< scale_max"),
    ),
    unique=(("instrument_name",),),
)

# Questionnaire columns are denormalized onto each item, so scoring needs one lookup rather than two.
ITEMS = Table(
    "ux_items",
    {
        "item_id": TEXT,
        **INSTRUMENTS.columns,
        "item_pos": INT,
        "item_text": TEXT,
        "subscale": TEXT,
    },
    primary_key="item_id",
    rules=(
        *INSTRUMENTS.rules,
        *required("item_id", "item_pos", "item_text"),
        check("item_pos", "> 0"),
        max_length("subscale", MAX_LABEL_LENGTH),
    ),
    unique=(("instrument_id", "item_pos"),),
    foreign_keys=(ForeignKey("instrument_id", "ux_instruments", cascade=True),),
)

ANSWERS = Table(
    "ux_answers",
    {"answer_id": TEXT, "user_id": TEXT, "instrument_id": TEXT, "ended": TIME},
    primary_key="answer_id",
    rules=required("answer_id", "user_id", "instrument_id", "ended"),
    unique=(("user_id", "instrument_id"),),
    foreign_keys=(
        ForeignKey("user_id", "volunteers", cascade=True),
        ForeignKey("instrument_id", "ux_instruments"),
    ),
    load_time="ended",
)

RESPONSES = Table(
    "ux_responses",
    {"response_item_id": TEXT, "answer_id": TEXT, "item_id": TEXT, "score": INT},
    primary_key="response_item_id",
    rules=required("response_item_id", "answer_id", "item_id", "score"),
    unique=(("answer_id", "item_id"),),
    foreign_keys=(
        ForeignKey("answer_id", "ux_answers", cascade=True),
        ForeignKey("item_id", "ux_items"),
    ),
)

# Each collection lists parent tables before their children.
GAME_TABLES = (VOLUNTEERS, PLAYERS, MAPS, SECTORS, GAMES, PARTICIPANTS, TELEMETRY)
QUESTIONNAIRE_TABLES = (INSTRUMENTS, ITEMS, ANSWERS, RESPONSES)
MODEL_TABLES = {table.name: table for table in (*GAME_TABLES, *QUESTIONNAIRE_TABLES)}
INPUT_TABLES = {table.name: table for table in (UPLOAD_LINES, STAGING, SCORE_FEED)}
