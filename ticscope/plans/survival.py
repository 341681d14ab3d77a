"""Survival analysis of player sessions by map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.trajectories import tics_between
from ticscope.plans import links
from ticscope.schema import TICS_PER_SECOND
from ticscope.sources.tables import open_model


def survival_by_map(model: Model, period_seconds: int = 5) -> DataFrame:
    """Return the Kaplan-Meier survival estimate per map at the end of each period containing a first death.

    Time is measured from a session's first sample. Sessions without a death are right-censored: they are
    ``at_risk`` only while recorded, so maps that players leave early do not look safer than they are.
    """
    first_death_tic = F.min(F.when(F.col("salud") == 0, F.col("tic")))
    survival_tics = tics_between(
        F.min("tic"), F.coalesce(first_death_tic, F.max("tic"))
    )
    session_outcomes = model.telemetry.groupBy("participant_id").agg(
        (
            F.floor(survival_tics / (period_seconds * TICS_PER_SECOND)) * period_seconds
        ).alias("from_second"),
        first_death_tic.isNotNull().alias("died"),
    )
    map_window = Window.partitionBy("map_id")
    return (
        links.with_map(session_outcomes, model)
        .groupBy("map_id", "from_second")
        .agg(F.count("*").alias("ended"), F.count_if("died").alias("deaths"))
        .withColumn(
            "at_risk", F.sum("ended").over(map_window.orderBy(F.desc("from_second")))
        )
        .where("deaths > 0")
        .withColumn(
            "survival",
            F.product(1 - F.col("deaths") / F.col("at_risk")).over(
                map_window.orderBy("from_second")
            ),
        )
        .select("map_id", "from_second", "at_risk", "deaths", "survival")
    )


def run_survival_by_map(
    spark: SparkSession, folder: str, period_seconds: int = 5
) -> DataFrame:
    """Compute the survival curve for each map."""
    return survival_by_map(open_model(spark, folder), period_seconds)
