"""Questionnaire statistics by item, subscale and answer sheet, and their correlation with gameplay metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.histograms import histogram, lower_median, upper_median
from ticscope.operators.relational import broadcast_if_small, first_per_group
from ticscope.plans import links
from ticscope.plans.reports import Reports
from ticscope.schema import EXPERIENCE_LEVELS, GENRES, MAIN_QUESTIONNAIRE
from ticscope.sources.tables import open_model

REVERSED_MARK = "(R)"
MOVEMENT_MEASURES = ["distancia_total", "tics_totales", "velocidad_media"]
MIN_CORRELATION_PAIRS = 3
MIN_STRAIGHT_LINE_ITEMS = 5


def keyed_responses(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Return in-range responses with item metadata, deduplicated per answer sheet and item by lowest ID.

    ``keyed`` is the score after reverse-scoring reverse-worded items, so higher values always mean
    a higher subscale level. Items missing either scale bound are excluded. The items are broadcast
    because shuffling by item would skew all responses into a few partitions.
    """
    in_range = responses.join(broadcast_if_small(items), "item_id").where(
        "score BETWEEN scale_min AND scale_max"
    )
    score = F.col("score").cast("long")
    reversed_score = F.col("scale_min") - score + F.col("scale_max")
    keyed_score = F.when(
        F.col("item_text").endswith(REVERSED_MARK), reversed_score
    ).otherwise(score)
    scored = in_range.select(
        "response_item_id",
        "answer_id",
        "item_id",
        "instrument_id",
        "subscale",
        "score",
        keyed_score.alias("keyed"),
    )
    return first_per_group(scored, ["answer_id", "item_id"], ["response_item_id"])


def ux_item_distribution(model: Model) -> DataFrame:
    """Compute response counts and raw score statistics for every item, including unanswered items.

    Null and out-of-range scores are counted separately and excluded from the statistics.
    """
    score = F.col("score")
    responses = model.ux_responses.join(model.ux_items, "item_id").withColumn(
        "off", F.expr("(score < scale_min OR score > scale_max) IS TRUE")
    )
    valid_score = F.when(~F.col("off"), score)
    summary_stats = responses.groupBy("item_id").agg(
        F.count("*").alias("responses"),
        F.count_if(score.isNull()).alias("null_scores"),
        F.count_if("off").alias("off_scale"),
        F.avg(valid_score).alias("mean_score"),
        F.stddev_samp(valid_score).alias("sd_score"),
    )
    median_and_mode = (
        histogram(responses.where(valid_score.isNotNull()), ["item_id"], "score")
        .groupBy("item_id")
        .agg(
            (lower_median("score") / 2 + upper_median("score") / 2).alias(
                "median_score"
            ),
            F.min_by(score, F.struct(-F.col("frequency"), score)).alias("mode_score"),
        )
    )
    items = model.ux_items.select("item_id")
    return (
        items.join(summary_stats, "item_id", "left")
        .join(median_and_mode, "item_id", "left")
        .fillna(0, ["responses", "null_scores", "off_scale"])
    )


def ux_keyed_scores(model: Model) -> DataFrame:
    """Compute the mean keyed score per answer sheet and subscale, using only items from the sheet's questionnaire."""
    return (
        keyed_responses(model.ux_responses, model.ux_items)
        .join(model.ux_answers, ["answer_id", "instrument_id"])
        .groupBy("answer_id", "subscale", "user_id")
        .agg(F.count("*").alias("items"), F.avg("keyed").alias("keyed_mean"))
    )


def _complete_subscales(model: Model) -> tuple[DataFrame, DataFrame]:
    """Return the multi-item subscales and the keyed responses of answer sheets that complete each subscale.

    Each response includes its sheet's ``total`` for that subscale.
    """
    subscale_keys = ["instrument_id", "subscale"]
    subscales = (
        model.ux_items.where("subscale IS NOT NULL")
        .groupBy(*subscale_keys)
        .agg(F.count("*").alias("items"))
        .where("items > 1")
    )
    sheet_window = Window.partitionBy("answer_id", *subscale_keys)
    responses = (
        keyed_responses(model.ux_responses, model.ux_items)
        .join(broadcast_if_small(subscales), subscale_keys)
        .withColumns(
            {
                "answered": F.count("*").over(sheet_window),
                "total": F.sum("keyed").over(sheet_window),
            }
        )
    )
    return subscales, responses.where("answered = items")


def ux_subscale_reliability(model: Model) -> DataFrame:
    """Compute Cronbach's alpha per subscale over complete answer sheets; null if their totals have no variance."""
    subscales, responses = _complete_subscales(model)
    item_stats = responses.groupBy("instrument_id", "subscale", "item_id").agg(
        F.count("*").alias("sheets"),
        F.var_samp("keyed").alias("item_variance"),
        F.var_samp("total").alias("total_variance"),
    )
    subscale_stats = item_stats.groupBy("instrument_id", "subscale").agg(
        F.max("sheets").alias("sheets"),
        F.try_divide(F.sum("item_variance"), F.max("total_variance")).alias("unshared"),
    )
    alpha = F.expr("items / (items - 1) * (1 - unshared)")
    return subscales.join(subscale_stats, ["instrument_id", "subscale"], "left").select(
        *subscales.columns, F.zeroifnull("sheets").alias("sheets"), alpha.alias("alpha")
    )


def ux_item_discrimination(model: Model) -> DataFrame:
    """Compute each item's item-rest correlation and alpha-if-deleted over sheets that complete its subscale.

    An item with a low correlation, or whose removal raises alpha, measures a different construct or is
    miskeyed. Each metric is null when the variance it divides by is zero; alpha requires two remaining items.
    """
    _, responses = _complete_subscales(model)
    rest_score = F.col("total") - F.col("keyed")
    item_stats = responses.groupBy("item_id", "instrument_id", "subscale", "items").agg(
        F.count("*").alias("sheets"),
        F.var_samp("keyed").alias("own"),
        F.var_samp(rest_score).alias("rest"),
        F.covar_samp("keyed", rest_score).alias("shared"),
    )
    other_variance_sum = F.sum("own").over(
        Window.partitionBy("instrument_id", "subscale")
    ) - F.col("own")
    return item_stats.withColumn("others", other_variance_sum).selectExpr(
        "item_id",
        "instrument_id",
        "subscale",
        "sheets",
        "try_divide(shared, sqrt(own * rest)) AS item_rest_correlation",
        "try_divide(items - 1, items - 2) * (1 - try_divide(others, rest)) AS alpha_without",
    )


def ux_movement_correlation(model: Model) -> DataFrame:
    """Compute Pearson's r and the score-on-measure regression slope across players, per subscale and measure."""
    reports = Reports(model)
    players = reports.player_movement().join(
        reports.player_ux_summary().where("puntaje_medio IS NOT NULL"), "player_id"
    )
    amount = F.col("amount")
    score = F.when(F.col("amount").isNotNull(), F.col("puntaje_medio"))
    is_defined = (
        (F.count(amount) >= MIN_CORRELATION_PAIRS)
        & (F.min(amount) < F.max(amount))
        & (F.min(score) < F.max(score))
    )
    covariance = F.when(is_defined, F.covar_pop(amount, score))
    return (
        players.unpivot(
            ["subscale", "puntaje_medio"], MOVEMENT_MEASURES, "measure", "amount"
        )
        .groupBy("subscale", "measure")
        .agg(
            F.count(amount).alias("pairs"),
            F.try_divide(covariance, F.stddev_pop(amount) * F.stddev_pop(score)).alias(
                "pearson"
            ),
            F.try_divide(covariance, F.var_pop(amount)).alias("slope"),
        )
    )


def ux_by_demographics(
    model: Model, questionnaire: str = MAIN_QUESTIONNAIRE
) -> DataFrame:
    """Compute consenting volunteers' mean scores by subscale, gender and experience, with subtotals as ``all``.

    Volunteers are weighted equally, regardless of how many answer sheets they submitted.
    """

    def normalize_category(column: str, allowed_values: Sequence[str]) -> Column:
        return F.when(F.col(column).isin(*allowed_values), F.col(column)).otherwise(
            "unknown"
        )

    respondents = links.respondent_means(model, questionnaire).withColumns(
        {
            "genre": normalize_category("user_genre", GENRES),
            "experience": normalize_category("user_level_of_exp", EXPERIENCE_LEVELS),
        }
    )
    grouping_sets = [
        ["subscale", "genre", "experience"],
        ["subscale", "genre"],
        ["subscale", "experience"],
        ["subscale"],
    ]
    return (
        respondents.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.count("*").alias("respondents"), F.avg("own_mean").alias("mean_score"))
        .fillna("all", ["genre", "experience"])
    )


def survey_completion(model: Model) -> DataFrame:
    """Report completion, conflicting scores and straight-lining per answer sheet, over its questionnaire's items."""
    sheet_keys = ["answer_id", "instrument_id"]
    score_ranges = (
        model.ux_responses.where("score IS NOT NULL")
        .groupBy("answer_id", "item_id")
        .agg(F.min("score").alias("lowest"), F.max("score").alias("highest"))
    )
    sheet_stats = (
        score_ranges.join(model.ux_items, "item_id")
        .groupBy(*sheet_keys)
        .agg(
            F.count("*").alias("items_answered"),
            F.count_if(F.col("lowest") < F.col("highest")).alias("conflicts"),
            (
                (F.count("*") >= MIN_STRAIGHT_LINE_ITEMS)
                & (F.min("lowest") == F.max("highest"))
            ).alias("straight_line"),
        )
    )
    expected_counts = model.ux_items.groupBy("instrument_id").agg(
        F.count("*").alias("items_expected")
    )
    answered = F.col("items_answered")
    status = (
        F.when(answered == 0, "blank")
        .when(answered == F.col("items_expected"), "complete")
        .otherwise("partial")
    )
    return (
        model.ux_answers.join(sheet_stats, sheet_keys, "left")
        .join(expected_counts, "instrument_id", "left")
        .fillna(
            {
                "items_expected": 0,
                "items_answered": 0,
                "conflicts": 0,
                "straight_line": False,
            }
        )
        .select(
            "answer_id",
            "items_expected",
            "items_answered",
            status.alias("status"),
            "conflicts",
            "straight_line",
        )
    )


def run_ux_item_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score distribution of every questionnaire item."""
    return ux_item_distribution(open_model(spark, folder))


def run_ux_keyed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each answer sheet's subscale scores, with reverse scoring applied."""
    return ux_keyed_scores(open_model(spark, folder))


def run_ux_subscale_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the internal consistency (Cronbach's alpha) of each subscale."""
    return ux_subscale_reliability(open_model(spark, folder))


def run_ux_item_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Return discrimination metrics for identifying items that reduce subscale reliability."""
    return ux_item_discrimination(open_model(spark, folder))


def run_ux_movement_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation of distance, play time and speed with each subscale."""
    return ux_movement_correlation(open_model(spark, folder))


def run_ux_by_demographics(
    spark: SparkSession, folder: str, questionnaire: str = MAIN_QUESTIONNAIRE
) -> DataFrame:
    """Return questionnaire results by gender and experience, with subtotals."""
    return ux_by_demographics(open_model(spark, folder), questionnaire)


def run_survey_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Flag blank, partially completed and straight-lined answer sheets."""
    return survey_completion(open_model(spark, folder))
