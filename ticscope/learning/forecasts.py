"""Game abandonment and next-cell prediction with a time-based train/test split."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import TargetEncoder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.geometry import cell_index
from ticscope.functions.keys import hash_bucket
from ticscope.learning.features import (
    MEASURES,
    SKILL_FEATURES,
    compute_play_features,
    aggregate_sessions,
)
from ticscope.learning.fitting import FitResult, build_pipeline
from ticscope.model import Model
from ticscope.operators.relational import first_per_group, join_aggregated
from ticscope.operators.sequences import SLICE_COLUMN, with_shifted_columns
from ticscope.operators.trajectories import SESSION_TRACK
from ticscope.plans import links
from ticscope.schema import CELL_SIZE, TICS_PER_SECOND, TIME
from ticscope.session import materialize
from ticscope.sources.tables import open_model, open_target
from ticscope.sources.warehouse import Transaction, Snapshot

# Train/test cutoff: games that started before this date are used for training, and the rest are scored.
FIRST_PREDICTED_DAY = "2025-04-14"

OPENING_TICS = 10 * TICS_PER_SECOND

# Maps are hashed into buckets to bound the model size. Each bucket's abandonment rate is
# smoothed towards the global rate with a prior weight of MAP_PRIOR_GAMES games.
MAP_BUCKETS = 4096
MAP_PRIOR_GAMES = 30.0

NEXT_CELL_BY_HEADING = "next_cell_by_heading"
NEXT_CELL_BY_ORIGIN = "next_cell_by_origin"
_ORIGIN_KEYS = ["map_id", "from_x", "from_y"]
_HEADING_KEYS = [*_ORIGIN_KEYS, "heading_x", "heading_y"]


def _is_in_test_period(first_day: str) -> Column:
    """Check whether a game started on or after ``first_day``.

    A null start time yields null, which excludes the game from both training and scoring.
    """
    return F.col("start_timestamp") >= F.lit(first_day).cast(TIME)


def compute_opening_features(
    model: Model, opening_tics: int = OPENING_TICS
) -> DataFrame:
    """Compute features over the first ``opening_tics`` of each game that has samples.

    The cutoff tic is joined to the samples per slice, so a long session does not skew the join.
    """
    points = SESSION_TRACK.points(model.telemetry, *MEASURES)
    slice_keys = ["participant_id", SLICE_COLUMN]
    slices = materialize(
        links.with_player(
            points.groupBy(*slice_keys).agg(F.min("tic").alias("first_tic")), model
        )
    )
    cutoffs = slices.groupBy("game_id").agg(
        (F.min("first_tic").cast("long") + opening_tics).alias("opening_end")
    )
    opening_samples = points.join(
        join_aggregated(slices, cutoffs, ["game_id"]), slice_keys
    ).where("tic <= opening_end")
    sessions = links.with_player(aggregate_sessions(opening_samples), model)
    games = model.games.withColumn(
        "map", hash_bucket(MAP_BUCKETS, "map_id").cast("double")
    )
    return compute_play_features(sessions.groupBy("game_id")).join(games, "game_id")


def abandonment_risk(model: Model, first_day: str = FIRST_PREDICTED_DAY) -> FitResult:
    """Predict each test game's abandonment probability by logistic regression on its opening features and map.

    If the training set does not contain both classes, no model is fitted and every risk is 0.5.
    """
    is_abandoned = F.expr(
        "CASE state WHEN 'abandoned' THEN true WHEN 'finished' THEN false END"
    )
    label_cols = {
        "later": _is_in_test_period(first_day),
        "abandoned": is_abandoned,
        "label": is_abandoned.cast("double"),
    }
    games = materialize(
        compute_opening_features(model)
        .withColumns(label_cols)
        .select("game_id", "map", *SKILL_FEATURES, *label_cols)
    )
    num_train_classes, num_test_classes = games.selectExpr(
        "count(DISTINCT label) FILTER (WHERE NOT later)",
        "count(DISTINCT label) FILTER (WHERE later)",
    ).first()
    pipeline_model = None
    scored = games.where("later").withColumn("risk", F.lit(0.5))
    if num_train_classes == 2:
        pipeline_model = _build_abandonment_pipeline().fit(
            games.where("NOT later AND label IS NOT NULL")
        )
        scored = pipeline_model.transform(games.where("later")).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = (
        evaluator.evaluate(scored.where("label IS NOT NULL"))
        if num_test_classes == 2
        else None
    )
    metrics = scored.agg(
        F.count("label").alias("labelled"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier_score"),
    )
    return FitResult(
        scored.select("game_id", "abandoned", "risk"), metrics, pipeline_model
    )


def _build_abandonment_pipeline() -> Pipeline:
    map_encoder = TargetEncoder(
        inputCol="map",
        outputCol="map_rate",
        handleInvalid="keep",
        smoothing=MAP_PRIOR_GAMES,
    )
    regression = build_pipeline(
        [*SKILL_FEATURES, "map_rate"], LogisticRegression(regParam=0.01, maxIter=20)
    )
    return Pipeline(stages=[map_encoder, *regression.getStages()])


def get_moves_with_heading(model: Model, cell_size: float = CELL_SIZE) -> DataFrame:
    """Return every cell transition with a heading extrapolated from the two preceding samples.

    ``heading_x`` and ``heading_y`` (-1, 0 or 1) point to the adjacent cell reached at constant velocity;
    both are 0 for a stationary player. Crossing two cell boundaries in one step counts as a diagonal move.
    """
    lag_cols = {
        "x1": ("pos_x", 1),
        "y1": ("pos_y", 1),
        "x2": ("pos_x", 2),
        "y2": ("pos_y", 2),
    }
    endpoint_cols = {"from_x": "x1", "from_y": "y1", "to_x": "pos_x", "to_y": "pos_y"}
    moves = (
        with_shifted_columns(
            SESSION_TRACK.points(model.telemetry),
            SESSION_TRACK.keys,
            SESSION_TRACK.sample_order,
            lag_cols,
        )
        .withColumns(
            {
                name: cell_index(source, cell_size)
                for name, source in endpoint_cols.items()
            }
        )
        .where("from_x <> to_x OR from_y <> to_y")
    )

    def estimate_crossing(axis: str) -> tuple[Column, Column]:
        """Return the direction along an axis and the number of steps needed to cross the cell boundary."""
        velocity = F.zeroifnull(F.col(f"{axis}1") - F.col(f"{axis}2"))
        boundary = (F.col(f"from_{axis}") + (velocity > 0).cast("double")) * cell_size
        steps_to_boundary = F.coalesce(
            F.try_divide(boundary - F.col(f"{axis}1"), velocity), F.lit(float("inf"))
        )
        return F.signum(velocity).cast("int"), F.ceil(
            F.greatest(steps_to_boundary, F.lit(1))
        )

    (direction_x, steps_x), (direction_y, steps_y) = estimate_crossing(
        "x"
    ), estimate_crossing("y")
    heading_cols = {
        "heading_x": F.when(steps_x <= steps_y, direction_x).otherwise(0),
        "heading_y": F.when(steps_y <= steps_x, direction_y).otherwise(0),
    }
    moves_with_map = links.with_map(
        moves.withColumns(heading_cols), model, "start_timestamp"
    )
    return moves_with_map.select(
        "tel_id", "start_timestamp", *_HEADING_KEYS, "to_x", "to_y"
    )


def fit_next_cell_model(txn: Transaction, moves: DataFrame) -> None:
    """Write the most frequent destination per (cell, heading) and per cell, given ``get_moves_with_heading`` output."""
    destination = F.struct(F.col("to_x").alias("x"), F.col("to_y").alias("y")).alias(
        "destination"
    )

    def get_top_destination(keys: list[str]) -> DataFrame:
        return first_per_group(
            moves.groupBy(*keys, destination).count(),
            keys,
            [F.desc("count"), "destination"],
        )

    txn.replace(
        {
            NEXT_CELL_BY_HEADING: get_top_destination(_HEADING_KEYS),
            NEXT_CELL_BY_ORIGIN: get_top_destination(_ORIGIN_KEYS),
        }
    )


def predict_next_cells(snapshot: Snapshot, moves: DataFrame) -> DataFrame:
    """Add ``predicted_x`` and ``predicted_y`` to the output of ``get_moves_with_heading``.

    Predicts the most frequent destination for the same cell and heading. Unseen combinations fall back
    to the adjacent cell along the heading or, for a stationary player, the cell's most frequent destination.
    """

    def extrapolate(axis: str) -> Column:
        return F.coalesce(
            F.try_add(f"from_{axis}", f"heading_{axis}"), f"from_{axis}"
        ).alias(axis)

    by_heading = snapshot.read(NEXT_CELL_BY_HEADING).select(
        *_HEADING_KEYS, F.col("destination").alias("usual_for_heading")
    )
    by_origin = snapshot.read(NEXT_CELL_BY_ORIGIN).select(
        *_ORIGIN_KEYS, F.col("destination").alias("usual")
    )
    is_stationary = F.expr("heading_x = 0 AND heading_y = 0")
    prediction = F.coalesce(
        "usual_for_heading",
        F.when(is_stationary, F.col("usual")),
        F.struct(extrapolate("x"), extrapolate("y")),
    )
    return (
        moves.join(by_heading, _HEADING_KEYS, "left")
        .join(by_origin, _ORIGIN_KEYS, "left")
        .select(
            *moves.columns,
            prediction["x"].alias("predicted_x"),
            prediction["y"].alias("predicted_y"),
        )
    )


def run_abandonment_prediction(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_day: str = FIRST_PREDICTED_DAY,
) -> DataFrame:
    """Predict abandonment from the first ten seconds of each test game, and save the model and its metrics."""
    return abandonment_risk(open_model(spark, folder), first_day).publish(
        open_target(spark, target), "abandonment_risk"
    )


def run_next_cell_prediction(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    first_day: str = FIRST_PREDICTED_DAY,
) -> DataFrame:
    """Train and save a next-cell model on games before the cutoff, and predict every move in later games."""
    moves = materialize(get_moves_with_heading(open_model(spark, folder)))
    with open_target(spark, target).change() as txn:
        fit_next_cell_model(txn, moves.where(~_is_in_test_period(first_day)))
    predictions = predict_next_cells(txn, moves.where(_is_in_test_period(first_day)))
    return predictions.select(
        "tel_id", "from_x", "from_y", "to_x", "to_y", "predicted_x", "predicted_y"
    )
