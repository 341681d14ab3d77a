"""Principal component analysis and missing-score imputation for questionnaire items.

Spark aggregates the answer sheets into sums per item pair. Only these item-by-item matrices are
collected to the driver, so their size depends on the number of items, not the number of sheets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.functions.keys import hash_bucket
from ticscope.model import Model
from ticscope.operators.kernels import compute_conditional_means
from ticscope.operators.relational import first_per_group
from ticscope.plans.psychometrics import keyed_responses
from ticscope.schema import MAIN_QUESTIONNAIRE, MAIN_SCALE
from ticscope.session import materialize
from ticscope.sources.tables import open_model, open_target

SCORE_ESTIMATES = "ux_score_estimates"

MIN_SHEETS = 10
FOLDS = 5

# Prior weight, in answer sheets, used to shrink each off-diagonal covariance towards 0.
PRIOR_SHEETS = 10


@dataclass(frozen=True)
class PairSums:
    """Sufficient statistics per item pair, over the sheets that answer both items.

    Holds the sheet count, the sum of the first item's scores and the sum of score products.
    """

    sheets: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    def means(self, default: float) -> np.ndarray:
        counts = self.sheets.diagonal()
        return np.where(
            counts > 0, self.sums.diagonal() / np.maximum(counts, 1), default
        )

    def covariance(self) -> np.ndarray:
        return (self.sheets * self.products - self.sums * self.sums.T) / np.maximum(
            self.sheets, 1
        ) ** 2


def _get_item_ids(model: Model, questionnaire: str) -> list[str]:
    items = (
        model.ux_items.where(F.col("instrument_name") == questionnaire)
        .select("item_id")
        .collect()
    )
    return sorted(item_id for (item_id,) in items)


def _build_score_vectors(
    responses: DataFrame, item_ids: Sequence[str], score_col: str
) -> DataFrame:
    """Build a ``scores`` array per sheet in ``item_ids`` order. Expects at most one response per sheet and item."""
    item_responses = responses.where(F.col("item_id").isin(list(item_ids)))
    score_map = F.map_from_entries(F.collect_list(F.struct("item_id", score_col)))
    sheets = item_responses.groupBy("answer_id").agg(score_map.alias("given"))
    scores = F.transform(
        F.lit(list(item_ids)).cast("array<string>"),
        lambda item_id: F.col("given")[item_id],
    )
    return sheets.select("answer_id", scores.cast("array<double>").alias("scores"))


def _compute_pair_sums(sheets: DataFrame, num_items: int, folds: int) -> np.ndarray:
    """Compute the three ``PairSums`` matrices for each ``fold``."""
    totals = (
        sheets.select("fold", "scores", F.posexplode("scores").alias("i", "first"))
        .select("fold", "i", "first", F.posexplode("scores").alias("j", "second"))
        .where("first IS NOT NULL AND second IS NOT NULL")
        .groupBy("fold", "i", "j")
        .agg(F.count("*"), F.sum("first"), F.sum(F.col("first") * F.col("second")))
    )
    matrices = np.zeros((folds, 3, num_items, num_items))
    fold, i, j, *sums = (column.to_numpy() for column in totals.toArrow().columns)
    matrices[fold, :, i, j] = np.column_stack(sums)
    return matrices


def compute_item_pca(
    model: Model, questionnaire: str = MAIN_QUESTIONNAIRE, num_components: int = 3
) -> DataFrame:
    """Compute the top principal components of the item correlation matrix, using keyed scores from complete sheets.

    Items that measure the same construct get similar weights. Each component's sign is chosen so that its
    largest-magnitude weight is positive. The result is empty if there are too few items or sheets, or if
    any item has zero variance.
    """
    item_ids = _get_item_ids(model, questionnaire)
    sheets = _build_score_vectors(
        keyed_responses(model.ux_responses, model.ux_items), item_ids, "keyed"
    )
    complete_sheets = sheets.where(F.forall("scores", F.isnotnull)).withColumn(
        "fold", F.lit(0)
    )
    sums = PairSums(*_compute_pair_sums(complete_sheets, len(item_ids), folds=1)[0])
    variances = sums.covariance().diagonal()
    rows = []
    if (
        len(item_ids) >= num_components
        and sums.sheets.min() >= MIN_SHEETS
        and variances.min() > 0
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(
            sums.covariance() / np.sqrt(np.outer(variances, variances))
        )
        for component in range(1, num_components + 1):
            weights = eigenvectors[:, -component] * np.sign(
                max(eigenvectors[:, -component], key=abs)
            )
            rows += [
                (component, item_id, eigenvalues[-component], weight)
                for item_id, weight in zip(item_ids, weights)
            ]
    components_pdf = pd.DataFrame(
        rows, columns=["component", "item_id", "eigenvalue", "weight"]
    )
    return model.spark.createDataFrame(
        components_pdf,
        "component int, item_id string, eigenvalue double, weight double",
    )


def impute_scores(
    model: Model,
    questionnaire: str = MAIN_QUESTIONNAIRE,
    scale: tuple[int, int] = MAIN_SCALE,
) -> DataFrame:
    """Return the observed ``score`` and a ``predicted`` score for every item of each sheet with an in-range response.

    The prediction is the item's conditional mean given the sheet's other responses, under a Gaussian
    model fitted on the other folds. Predictions of observed scores can therefore be evaluated without leakage.
    """
    min_score, max_score = scale
    item_ids = _get_item_ids(model, questionnaire)
    valid_responses = model.ux_responses.where(
        F.col("score").between(min_score, max_score)
    )
    responses = first_per_group(
        valid_responses, ["answer_id", "item_id"], ["response_item_id"]
    )
    sheets = materialize(
        _build_score_vectors(responses, item_ids, "score").withColumn(
            "fold", hash_bucket(FOLDS, "answer_id")
        )
    )
    fold_sums = _compute_pair_sums(sheets, len(item_ids), FOLDS)
    gaussians = [
        _fit_gaussian(
            PairSums(*np.delete(fold_sums, fold, axis=0).sum(axis=0)),
            (min_score + max_score) / 2,
        )
        for fold in range(FOLDS)
    ]

    @F.pandas_udf("array<double>")
    def predict_scores(folds: pd.Series, scores: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                compute_conditional_means(
                    np.stack(scores), folds.to_numpy(), gaussians
                ).clip(min_score, max_score)
            )
        )

    return (
        sheets.withColumn("predicted", predict_scores("fold", "scores"))
        .select(
            "answer_id",
            F.inline(
                F.arrays_zip(
                    F.lit(item_ids).cast("array<string>").alias("item_id"),
                    "scores",
                    "predicted",
                )
            ),
        )
        .select(
            "answer_id",
            "item_id",
            F.col("scores").cast("int").alias("score"),
            "predicted",
        )
    )


def _fit_gaussian(sums: PairSums, default_mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the means and a regularised covariance matrix, since a raw pairwise estimate may not be invertible."""
    shrinkage_factor = np.maximum(
        sums.sheets / (sums.sheets + PRIOR_SHEETS), np.eye(len(sums.sheets))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sums.covariance() * shrinkage_factor)
    eigenvalue_floor = max(eigenvalues.max(initial=0) / 50, 1e-6)
    return (
        sums.means(default_mean),
        (eigenvectors * np.maximum(eigenvalues, eigenvalue_floor)) @ eigenvectors.T,
    )


def run_ux_item_components(
    spark: SparkSession, folder: str, questionnaire: str = MAIN_QUESTIONNAIRE
) -> DataFrame:
    """Compute a questionnaire's top three principal components to check whether its items group by subscale."""
    return compute_item_pca(open_model(spark, folder), questionnaire)


def run_ux_score_imputation(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Impute missing scores in incomplete answer sheets, and write the estimates to a separate table."""
    with open_target(spark, target).change() as txn:
        txn.replace({SCORE_ESTIMATES: impute_scores(open_model(spark, folder))})
    return txn.read(SCORE_ESTIMATES)
