"""Models of play style, experience level and perceived skill, based on gameplay features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.learning.features import (
    SKILL_FEATURES,
    compute_play_features,
    aggregate_sessions,
)
from ticscope.learning.fitting import FitResult, cross_fit, build_pipeline
from ticscope.model import Model
from ticscope.plans import links
from ticscope.schema import EXPERIENCE_LEVELS, MAIN_QUESTIONNAIRE, MAIN_SCALE
from ticscope.session import run_concurrently, materialize
from ticscope.sources.tables import open_model, open_target

STYLE_FEATURES = ["speed", "idle_share", "hurt_share"]
STYLE_SEEDS = (1, 2, 3)


def play_styles(model: Model, num_clusters: int = 4, min_pairs: int = 20) -> FitResult:
    """Cluster players with at least ``min_pairs`` sample pairs by standardised speed, idle share and damage frequency.

    Runs k-means concurrently with several seeds and keeps the model with the lowest training cost.
    """
    features = compute_play_features(
        links.with_player(aggregate_sessions(model.telemetry), model).groupBy(
            "player_id"
        )
    )
    players = materialize(
        features.where(F.col("pairs") >= min_pairs).select("player_id", *STYLE_FEATURES)
    )
    if players.isEmpty():
        return FitResult(
            players.withColumn("style", F.lit(0)),
            _clustering_quality(players, None),
            None,
        )

    def fit_kmeans(seed: int) -> PipelineModel:
        scaler = StandardScaler(
            inputCol="features", outputCol="standardised", withMean=True
        )
        kmeans = KMeans(
            featuresCol="standardised",
            predictionCol="style",
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=1e-3,
        )
        return build_pipeline(STYLE_FEATURES, scaler, kmeans).fit(players)

    costs = {
        candidate: candidate.stages[-1].summary.trainingCost
        for candidate in run_concurrently(model.spark, fit_kmeans, STYLE_SEEDS)
    }
    best_model = min(costs, key=costs.get)
    return FitResult(
        best_model.transform(players).select(*players.columns, "style"),
        _clustering_quality(players, costs[best_model]),
        best_model,
    )


def _clustering_quality(players: DataFrame, cost: float | None) -> DataFrame:
    return players.agg(
        F.count("*").alias("players"),
        F.lit(cost).cast("double").alias("within_cluster_squares"),
    )


def _volunteer_features(model: Model) -> DataFrame:
    """Compute features across all sessions for each consenting volunteer who has samples."""
    sessions = links.with_player(aggregate_sessions(model.telemetry), model).join(
        model.players, "player_id"
    )
    return compute_play_features(sessions.groupBy("user_id")).join(
        links.consenting_volunteers(model), "user_id"
    )


def experience_levels(model: Model) -> FitResult:
    """Predict each volunteer's experience level by multinomial logistic regression, using self-reports as labels."""
    levels = F.array(*map(F.lit, EXPERIENCE_LEVELS))
    reported_level = F.when(
        F.col("user_level_of_exp").isin(*EXPERIENCE_LEVELS), F.col("user_level_of_exp")
    )
    label_cols = {
        "reported": reported_level,
        "label": F.array_position(levels, reported_level) - 1.0,
    }
    volunteers = (
        _volunteer_features(model)
        .withColumns(label_cols)
        .select("user_id", *SKILL_FEATURES, *label_cols)
    )
    pipeline = build_pipeline(
        SKILL_FEATURES,
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=20),
    )
    scored, pipeline_model = cross_fit(volunteers, "user_id", pipeline, fallback=0)
    predictions = scored.select(
        "user_id",
        "reported",
        levels[F.col("prediction").cast("int")].alias("predicted"),
    )
    level_counts = (
        predictions.where("reported IS NOT NULL")
        .groupBy("reported")
        .agg(
            F.count("*").alias("volunteers"),
            F.count_if(F.col("predicted") == F.col("reported")).alias("right"),
        )
    )
    metrics = level_counts.agg(
        F.zeroifnull(F.sum("volunteers")).alias("labelled"),
        (F.sum("right") / F.sum("volunteers")).alias("held_out_accuracy"),
        (F.max("volunteers") / F.sum("volunteers")).alias("commonest_level_share"),
    )
    return FitResult(predictions, metrics, pipeline_model)


def felt_skill(
    model: Model,
    questionnaire: str = MAIN_QUESTIONNAIRE,
    subscale: str = "Mastery",
    scale: tuple[int, int] = MAIN_SCALE,
) -> FitResult:
    """Predict each volunteer's mean in-range subscale score by ridge regression, including for non-respondents."""
    min_score, max_score = scale
    items = model.ux_items.where(
        (F.col("instrument_name") == questionnaire) & (F.col("subscale") == subscale)
    )
    responses = model.ux_responses.where(
        F.col("score").between(min_score, max_score)
    ).join(items, "item_id", "left_semi")
    volunteers = (
        _volunteer_features(model)
        .join(links.score_totals(responses, model.ux_answers), "user_id", "left")
        .selectExpr("user_id", *SKILL_FEATURES, "score_sum / scored AS label")
    )
    pipeline = build_pipeline(
        SKILL_FEATURES, LinearRegression(solver="normal", regParam=0.01)
    )
    scored, pipeline_model = cross_fit(
        volunteers, "user_id", pipeline, fallback=(min_score + max_score) / 2
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_score)), F.lit(max_score)
    )
    predictions = scored.select(
        "user_id", F.col("label").alias("actual"), clipped_prediction.alias("predicted")
    )
    metrics = predictions.agg(
        F.count("actual").alias("labelled"),
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias(
            "held_out_rmse"
        ),
        F.stddev_pop("actual").alias("actual_sd"),
    )
    return FitResult(predictions, metrics, pipeline_model)


def run_play_style_clusters(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster players into four play styles, and save the scaler and centroids."""
    return play_styles(open_model(spark, folder)).publish(
        open_target(spark, target), "play_styles"
    )


def run_experience_classifier(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict each volunteer's experience level from gameplay, and save the model and its held-out accuracy."""
    return experience_levels(open_model(spark, folder)).publish(
        open_target(spark, target), "experience_levels"
    )


def run_ux_score_regression(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict each volunteer's perceived skill, and save the model and its held-out error."""
    return felt_skill(open_model(spark, folder)).publish(
        open_target(spark, target), "felt_skill"
    )
