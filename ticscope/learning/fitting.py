"""Training, cross-fitting and persistence of Spark ML pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.operators.relational import union_all
from ticscope.session import run_concurrently, materialize
from ticscope.sources.warehouse import Snapshot, Warehouse

FOLDS = 3


@dataclass(frozen=True)
class FitResult:
    """A job's ``predictions``, single-row ``quality`` metrics and ``model`` (None if training data was insufficient)."""

    predictions: DataFrame
    quality: DataFrame
    model: PipelineModel | None

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Write ``<name>``, ``<name>_quality`` and the model in one transaction, and return the ``<name>`` table."""
        with warehouse.change() as txn:
            writes = [
                lambda: txn.replace(
                    {name: self.predictions, f"{name}_quality": self.quality}
                )
            ]
            txn.artifacts.pop(name, None)
            if self.model is not None:
                writes.append(lambda: self.model.save(txn.new_artifact(name)))
            run_concurrently(warehouse.spark, lambda write: write(), writes)
        return txn.read(name)


def load_model(snapshot: Snapshot, name: str) -> PipelineModel:
    """Load a published model.

    It expects the features it was trained on, from ``compute_play_features`` or ``compute_opening_features``.
    """
    return PipelineModel.load(snapshot.artifacts[name])


def build_pipeline(feature_cols: Sequence[str], *stages: Estimator) -> Pipeline:
    """Build a pipeline that assembles ``feature_cols`` into a ``features`` vector, then runs ``stages``."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            *stages,
        ]
    )


def cross_fit(
    df: DataFrame, key: str, pipeline: Pipeline, fallback: float
) -> tuple[DataFrame, PipelineModel | None]:
    """Add an out-of-fold ``prediction`` to every row.

    Rows are hashed into folds by ``key``. Each fold is scored by a model trained on the other folds'
    labelled rows, or with ``fallback`` if there are none. Also returns a model trained on all labelled rows.
    """
    df = materialize(df.withColumn("fold", hash_bucket(FOLDS, key)))
    labelled = df.where("label IS NOT NULL")
    folds_with_labels = set(labelled.agg(F.collect_set("fold")).first()[0])

    def fit_excluding_fold(fold: int) -> PipelineModel | None:
        return (
            pipeline.copy().fit(labelled.where(F.col("fold") != fold))
            if folds_with_labels - {fold}
            else None
        )

    def score_fold(fold: int, model: PipelineModel | None) -> DataFrame:
        held_out = df.where(F.col("fold") == fold)
        scored = (
            model.transform(held_out)
            if model
            else held_out.withColumn("prediction", F.lit(float(fallback)))
        )
        return scored.select(*df.columns, "prediction")

    *fold_models, full_model = run_concurrently(
        df.sparkSession, fit_excluding_fold, range(FOLDS + 1)
    )
    return (
        union_all(score_fold(fold, model) for fold, model in enumerate(fold_models)),
        full_model,
    )
