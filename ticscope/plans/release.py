"""Release the study's analysis table, with one pseudonymised row per consenting volunteer, and its codebook."""

from __future__ import annotations

import hashlib
import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.trajectories import path_lengths
from ticscope.plans import links
from ticscope.plans.psychometrics import ux_keyed_scores
from ticscope.schema import (
    EXPERIENCE_LEVELS,
    GENRES,
    MAIN_QUESTIONNAIRE,
    TICS_PER_SECOND,
)
from ticscope.session import materialize
from ticscope.sources.layouts import clustered
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction

log = logging.getLogger(__name__)

RELEASE = "release_subjects"
CODEBOOK = "release_codebook"
PRIVATE_SUBJECT_MAPPING = "private_subject_links"

SECRET_ENV_VAR = "TICSCOPE_RELEASE_SECRET"
MIN_GROUP_SIZE = 5
UNKNOWN, SUPPRESSED = "unknown", "suppressed"

# Maps each released score column to its subscale in the main questionnaire.
SUBSCALES = {"agency": "Agency", "mastery": "Mastery", "kinship": "Kinship"}

_SHA256_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


def pseudonymise(identifier: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 of an ID, which is deterministic per secret and cannot be computed without it.

    The key is embedded in the query plan, so the job's event logs are as sensitive as the secret.
    """
    key = secret.encode()
    key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return F.sha2(
        F.concat(
            outer_key,
            F.unhex(F.sha2(F.concat(inner_key, identifier.cast("binary")), 256)),
        ),
        256,
    )


def _anonymise_demographics(model: Model, min_group_size: int) -> DataFrame:
    def normalize_category(column: str, allowed_values: tuple[str, ...]) -> Column:
        return F.when(F.col(column).isin(*allowed_values), F.col(column)).otherwise(
            UNKNOWN
        )

    quasi_ids = {
        "genre": normalize_category("user_genre", GENRES),
        "experience": normalize_category("user_level_of_exp", EXPERIENCE_LEVELS),
    }
    volunteers = links.consenting_volunteers(model).withColumns(quasi_ids)
    # The counts are safe to broadcast: there is at most one row per pair of allowed values.
    with_group_size = volunteers.join(
        F.broadcast(volunteers.groupBy(*quasi_ids).count()), list(quasi_ids)
    )
    masked_cols = (
        F.when(F.col("count") >= min_group_size, F.col(name))
        .otherwise(SUPPRESSED)
        .alias(name)
        for name in quasi_ids
    )
    return with_group_size.select("user_id", *masked_cols)


def subjects(
    model: Model, secret: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Build the release rows, still including ``user_id``. See ``build_codebook`` for column definitions."""
    player_totals = (
        links.with_player(path_lengths(model.telemetry), model)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("tics").alias("tics"),
            F.sum("dist").alias("dist"),
        )
    )
    metric_cols = player_totals.columns[1:]
    user_totals = (
        player_totals.join(model.players, "player_id")
        .groupBy("user_id")
        .sum(*metric_cols)
        .toDF("user_id", *metric_cols)
    )
    main_items = model.ux_items.where(F.col("instrument_name") == MAIN_QUESTIONNAIRE)
    scores = ux_keyed_scores(
        model.replace(
            ux_items=model.ux_items.join(main_items, "instrument_id", "left_semi")
        )
    )
    mean_exprs = (
        F.avg(F.when(scores.subscale == subscale, scores.keyed_mean)).alias(name)
        for name, subscale in SUBSCALES.items()
    )
    return (
        _anonymise_demographics(model, min_group_size)
        .select(
            "user_id",
            pseudonymise(F.col("user_id"), secret).alias("subject_id"),
            "genre",
            "experience",
        )
        .join(user_totals, "user_id", "left")
        .fillna(0, metric_cols)
        .join(scores.groupBy("user_id").agg(*mean_exprs), "user_id", "left")
    )


def build_codebook(model: Model, min_group_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Build the codebook with each released column's ``meaning`` and, for scores, the ordered ``questions``."""
    masking_note = f"{UNKNOWN} if not given, {SUPPRESSED} if fewer than {min_group_size} subjects share genre and experience"
    scoring_note = "Mean over the subject's sheets of the mean on-scale answer, with questions marked (R) mirrored"
    column_definitions = [
        (
            "subject_id",
            "A pseudonym, the same in every release made with the same secret",
            None,
        ),
        ("genre", f"One of {', '.join(GENRES)}; {masking_note}", None),
        (
            "experience",
            f"Self-reported, one of {', '.join(EXPERIENCE_LEVELS)}; {masking_note}",
            None,
        ),
        ("sessions", "The number of recorded sessions", None),
        ("tics", f"Their total length, at {TICS_PER_SECOND} tics per second", None),
        ("dist", "The total distance covered in them, in map units", None),
        *((name, scoring_note, subscale) for name, subscale in SUBSCALES.items()),
    ]
    definitions_df = model.spark.createDataFrame(
        column_definitions, "column string, meaning string, subscale string"
    )
    question = F.struct("item_pos", "item_text", "scale_min", "scale_max")
    main_items = model.ux_items.where(F.col("instrument_name") == MAIN_QUESTIONNAIRE)
    questions = main_items.groupBy("subscale").agg(
        F.sort_array(F.collect_set(question)).alias("questions")
    )
    return (
        definitions_df.join(questions, "subscale", "left")
        .select("column", "meaning", "questions")
        .coalesce(1)
    )


def release_dataset(
    txn: Transaction, model: Model, secret: str, min_group_size: int = MIN_GROUP_SIZE
) -> None:
    """Overwrite the release table, its codebook and the private subject-to-volunteer mapping.

    The release is sorted by pseudonym so that row order cannot be used to re-identify subjects.
    """
    if not secret:
        raise ValueError("Without a secret, anyone could work out the pseudonyms.")
    subjects_df = materialize(subjects(model, secret, min_group_size))
    release_df = clustered(subjects_df.drop("user_id"), ["subject_id"])
    mapping_df = subjects_df.select("user_id", "subject_id")
    txn.replace(
        {
            RELEASE: release_df,
            PRIVATE_SUBJECT_MAPPING: mapping_df,
            CODEBOOK: build_codebook(model, min_group_size),
        }
    )


def run_study_dataset_release(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    secret: str | None = None,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish the pseudonymised analysis table and codebook, and return the table joined to the private mapping.

    The secret defaults to the TICSCOPE_RELEASE_SECRET environment variable. If neither is set, an
    ephemeral random secret is used, so the pseudonyms will not match any other release.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR)
    if not secret:
        log.info(
            "%s is not set, so this release gets pseudonyms of its own", SECRET_ENV_VAR
        )
    with open_target(spark, target).change() as txn:
        release_dataset(
            txn,
            open_model(spark, folder),
            secret or secrets.token_hex(),
            min_group_size,
        )
    release_df = txn.read(RELEASE)
    return (
        txn.read(PRIVATE_SUBJECT_MAPPING)
        .join(release_df, "subject_id")
        .select("user_id", *release_df.columns)
    )
