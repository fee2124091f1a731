"""Choosing between kinds of regressors by cross-validation.

Every row is predicted once, by a model that never saw its fold.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.features import feature_assembler
from barflow.operators.regression import GBTParams, finite_inputs, gbt_pipeline, score
from barflow.schemas import FEATURES, LABEL


def _behind_features(regressor) -> Pipeline:
    return Pipeline(stages=[finite_inputs(FEATURES), feature_assembler([f"x_{c}" for c in FEATURES]), regressor])


def candidates(params: GBTParams = GBTParams()) -> dict[str, Pipeline]:
    """The kinds to choose from, by name."""
    return {"boosted": gbt_pipeline(params),
            "forest": _behind_features(RandomForestRegressor(
                featuresCol="features", labelCol=LABEL, numTrees=params.trees, maxDepth=8, maxBins=params.max_bins,
                featureSubsetStrategy="all", seed=params.seed)),
            "linear": _behind_features(LinearRegression(featuresCol="features", labelCol=LABEL))}


def cross_validate(rows: DataFrame, kinds: dict[str, Pipeline], fold: str = "fold", threads: int = 8) -> DataFrame:
    """Per kind: n_rows, rmse, mae and r2 over all predictions, and which kind is ``chosen``.

    The smallest rmse wins, ties go to the first name.  With fewer than two
    folds that hold rows the errors are null and nothing is chosen.  ``rows``
    are read once per fit and should be stored.
    """
    spark = rows.sparkSession
    total = rows.agg(F.count("*").alias("n"), F.var_pop(LABEL).alias("variance"),
                     F.collect_set(fold).alias("folds")).first()

    def held_out(kind: str, held: int) -> tuple[str, float, float]:
        model = kinds[kind].fit(rows.where(F.col(fold) != held))
        error = F.col("prediction") - F.col(LABEL)
        sums = score(model, rows.where(F.col(fold) == held)).agg(F.sum(error * error), F.sum(F.abs(error))).first()
        return kind, sums[0], sums[1]

    tasks = [(k, f) for k in kinds for f in total["folds"]] if len(total["folds"]) > 1 else []
    with ThreadPoolExecutor(threads) as pool:
        sums = list(pool.map(lambda task: held_out(*task), tasks))
    result = []
    for kind in kinds:
        rmse = mae = r2 = None
        if tasks:
            squared = sum(s for k, s, _ in sums if k == kind) / total["n"]
            rmse, mae = squared ** 0.5, sum(a for k, _, a in sums if k == kind) / total["n"]
            r2 = 1 - squared / total["variance"] if total["variance"] else None
        result.append((kind, total["n"], rmse, mae, r2))
    best = min(((r[2], r[0]) for r in result if r[2] is not None), default=(None, None))[1]
    return spark.createDataFrame([(*r, r[0] == best) for r in result],
                                 "kind string, n_rows bigint, rmse double, mae double, r2 double, chosen boolean")


def fit_chosen(rows: DataFrame, kinds: dict[str, Pipeline], compared: DataFrame) -> PipelineModel | None:
    """The chosen kind fitted on all rows; None when nothing was chosen."""
    chosen = compared.where("chosen").first()
    return kinds[chosen["kind"]].fit(rows) if chosen else None
