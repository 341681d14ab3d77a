"""Publish the reports as tables, SQL views and a materialized questionnaire summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.model import Model
from ticscope.operators.relational import union_all
from ticscope.plans.reports import HOTSPOT_VIEW, MOVEMENT_VIEW, Reports
from ticscope.schema import MODEL_TABLES
from ticscope.sources.layouts import clustered
from ticscope.sources.tables import open_folder, open_model, open_target
from ticscope.sources.warehouse import Transaction, Snapshot

UX_SUMMARY = "mv_player_ux_summary"

STORED_REPORTS = {
    "session_duration_by_map": Reports.session_duration_by_map,
    "trajectory_extremes": Reports.trajectory_extremes,
    "above_average_responses": Reports.above_average_responses,
    "top_hotspot": Reports.top_hotspot,
    "shortest_path_ux": Reports.shortest_path_ux,
    "player_distance_speed": Reports.player_distance_speed,
}

# Maps each output to its published name and the column summed for its control total.
CONTROL_TOTALS = {
    "session_duration_by_map": ("session_duration_by_map", "sesiones"),
    "trajectory_extremes": ("trajectory_extremes", "trayectoria_max"),
    "above_average_responses": ("above_average_responses", "score"),
    "top_hotspot": ("top_hotspot", "visitas"),
    "shortest_path_ux": ("shortest_path_ux", "ux_promedio"),
    "player_distance_speed": ("player_distance_speed", "distancia_total"),
    "player_movement": (MOVEMENT_VIEW, "tics_totales"),
    "sector_hotspots": (HOTSPOT_VIEW, "visitas"),
    "player_ux_summary": (UX_SUMMARY, "items"),
}


def _ux_summary_by_player(model: Model) -> DataFrame:
    return clustered(Reports(model).player_ux_summary(), ["player_id"])


def refresh_ux_summary(txn: Transaction) -> None:
    """Overwrite the materialized UX summary, clustered by player for lookups. It does not update automatically."""
    txn.replace({UX_SUMMARY: _ux_summary_by_player(txn.model)})


def publish_reports(txn: Transaction, model: Model) -> Reports:
    """Overwrite the six stored reports and the questionnaire summary from a single model snapshot.

    Telemetry is aggregated once for all reports. The returned ``Reports`` reuses those aggregates.
    """
    reports = Reports(model).share_summaries()
    outputs = {
        name: build_report(reports) for name, build_report in STORED_REPORTS.items()
    }
    txn.replace({**outputs, UX_SUMMARY: _ux_summary_by_player(model)})
    return reports


def register_views(snapshot: Snapshot, reports: Reports | None = None) -> None:
    """Register the model tables, the two report views and every table in ``snapshot`` as temp views.

    No rows are read. Pass ``reports`` to build the views on precomputed aggregates.
    """
    reports = reports or Reports(snapshot.model, look_ahead=False)
    views = {
        name: snapshot.read(name)
        for name in snapshot.folders.keys() - MODEL_TABLES.keys()
    }
    views.update({name: reports.model[name] for name in MODEL_TABLES})
    views.update(
        {
            MOVEMENT_VIEW: reports.player_movement(),
            HOTSPOT_VIEW: reports.sector_hotspots(),
        }
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def execute_sql(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """Run a SQL query against a folder's current tables and views. Only referenced tables are scanned."""
    register_views(open_folder(spark, folder))
    return spark.sql(query)


def control_totals(spark: SparkSession) -> DataFrame:
    """Return each output's row count and control column sum, reading it by name as a consumer would."""
    return union_all(
        spark.table(view).agg(
            F.lit(report).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(column)).cast("double").alias("total"),
        )
        for report, (view, column) in CONTROL_TOTALS.items()
    )


def run_analytics_publish(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish all reports, views and the questionnaire summary, and return their control totals."""
    with open_target(spark, target).change() as txn:
        reports = publish_reports(txn, open_model(spark, folder))
    register_views(txn, reports)
    return control_totals(spark)
