"""A snapshot of the study's data model as a set of DataFrames."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticscope.rules import Table
from ticscope.schema import INSTRUMENTS, ITEMS, MODEL_TABLES

TableSource = DataFrame | Callable[[], DataFrame]

_ITEMS_WITHOUT_FOREIGN_KEYS = dataclasses.replace(ITEMS, foreign_keys=())


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can detect as empty and prune from joins."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class Model:
    """The model's tables, accessible by name or attribute: ``model["games"]`` or ``model.games``.

    Each source is a DataFrame or a callable that loads it lazily on first access. Tables without a
    source are empty, except for the questionnaires table, which is derived from the items.
    """

    def __init__(
        self, spark: SparkSession, sources: Mapping[str, TableSource] | None = None
    ):
        self.spark = spark
        self._sources = dict(sources or {})
        if unknown := sorted(self._sources.keys() - MODEL_TABLES.keys()):
            raise ValueError(f"Not tables of the model: {', '.join(unknown)}")

    @property
    def stored(self) -> list[Table]:
        """Definitions of the tables that have a source, with parent tables first.

        If questionnaires are derived from the items, the items have no parent table and thus no foreign keys.
        """
        definitions = (
            MODEL_TABLES
            if INSTRUMENTS.name in self._sources
            else {**MODEL_TABLES, ITEMS.name: _ITEMS_WITHOUT_FOREIGN_KEYS}
        )
        return [table for name, table in definitions.items() if name in self._sources]

    def replace(self, **tables: DataFrame) -> Model:
        """Return a new model with the given tables replaced, leaving this one unchanged."""
        return Model(self.spark, {**self._sources, **tables})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._sources:
            if name == INSTRUMENTS.name:
                return extract_instruments(self.ux_items)
            return empty_table(self.spark, MODEL_TABLES[name].schema)
        if not isinstance(self._sources[name], DataFrame):
            self._sources[name] = self._sources[name]()
        return self._sources[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in MODEL_TABLES:
            raise AttributeError(name)
        return self[name]


def extract_instruments(items: DataFrame) -> DataFrame:
    """Return one row per questionnaire, derived from the denormalised columns on its items."""
    instrument_struct = F.min(F.struct(*INSTRUMENTS.columns)).alias("instrument")
    return items.groupBy("instrument_id").agg(instrument_struct).select("instrument.*")
