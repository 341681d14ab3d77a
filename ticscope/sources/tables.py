"""Open a directory of tables with their declared schemas.

The directory is either a warehouse or contains one ``<table>.parquet`` file or directory per table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ticscope.errors import MissingInputError
from ticscope.model import Model
from ticscope.rules import Table
from ticscope.session import scratch_path
from ticscope.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


def open_folder(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot of ``folder``. Raise ``MissingInputError`` if it contains no tables."""
    snapshot = Warehouse(spark, folder).snapshot()
    if not snapshot.folders:
        raise MissingInputError(f"No tables in {snapshot.root}")
    return snapshot


def open_model(spark: SparkSession, folder: str) -> Model:
    """Open the model stored in ``folder``. Tables that were never written are read as empty."""
    return open_folder(spark, folder).model


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a required table from ``folder``."""
    return open_folder(spark, folder).read(table.name)


def open_target(
    spark: SparkSession, target: str | None, start_from: str | None = None
) -> Warehouse:
    """Open the output warehouse at ``target``, defaulting to a new one in the shared directory.

    If the warehouse has no model yet, it is initialized with a shallow clone of the model in
    ``start_from``. The source files are read in place and never modified.
    """
    warehouse = Warehouse(spark, target or scratch_path(spark, "warehouse"))
    if target is None:
        log.info(
            "No target was given, so the input stays as it is and the output goes to %s",
            warehouse.root,
        )
    if start_from is not None:
        with warehouse.change() as change:
            if not change.model.stored:
                source = open_folder(spark, start_from)
                for table in source.model.stored:
                    change.adopt(table.name, table.schema, source.folders[table.name])
    return warehouse
