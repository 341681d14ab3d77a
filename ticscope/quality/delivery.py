"""Monitor the quality of telemetry delivery from the loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.operators.trajectories import MAX_GAP_TICS, steps
from ticscope.sources.tables import open_model


def delivery_health(samples: DataFrame, max_gap: int = MAX_GAP_TICS) -> DataFrame:
    """Count samples and delivery faults per arrival date, comparing each sample with the previous one by tic.

    ``repeated_tics`` counts duplicate tics, ``gaps`` counts recording gaps totalling ``gap_tics``,
    and ``overtakings`` counts out-of-order samples, which have a later tic but arrived earlier.
    """
    elapsed = F.col("elapsed")
    return (
        steps(samples, previous={"arrival_before": "registered_at"})
        .groupBy(F.to_date("registered_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(elapsed == 0).alias("repeated_tics"),
            F.count_if(elapsed > max_gap).alias("gaps"),
            F.sum(F.when(elapsed > max_gap, elapsed).otherwise(0)).alias("gap_tics"),
            F.count_if(
                (elapsed > 0) & (F.col("registered_at") < F.col("arrival_before"))
            ).alias("overtakings"),
        )
    )


def run_delivery_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of resent, lost and out-of-order samples."""
    return delivery_health(open_model(spark, folder).telemetry)
