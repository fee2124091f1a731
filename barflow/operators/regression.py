"""Fitting, scoring and evaluating the bar regressor.

The regressor explains a bar's close from the same bar's open, high, low
and volume.  The label is not a later price, so its error measures fit,
not forecasting skill.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators.features import feature_assembler
from barflow.schemas import FEATURES, LABEL


@dataclass(frozen=True)
class GBTParams:
    """Boosted regression trees: squared loss, no subsampling, all features."""
    trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    step_size: float = 0.1
    seed: int = 42


# Largest finite double: tree inputs must be finite, and clamping infinity
# to it keeps the order of values, which is all a tree split looks at.
MAX_DOUBLE = 1.7976931348623157e308


def finite_inputs(features: list[str] | None = None, prefix: str = "x_") -> SQLTransformer:
    """Stage that copies each feature as a finite number for the trees.

    Infinity becomes the largest finite double of its sign; null and NaN,
    which only an incomplete bar carries, become 0.
    """
    exprs = ", ".join(
        f"CASE WHEN `{c}` IS NULL OR isnan(`{c}`) THEN 0.0D "
        f"ELSE greatest(least(`{c}`, {MAX_DOUBLE!r}D), -{MAX_DOUBLE!r}D) END AS `{prefix}{c}`"
        for c in (features or FEATURES))
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def gbt_pipeline(params: GBTParams = GBTParams(), features: list[str] | None = None,
                 label: str = LABEL) -> Pipeline:
    """Finite copies of the features, the vector packing, then a GBT regressor."""
    features = list(features or FEATURES)
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       maxIter=params.trees, maxDepth=params.max_depth,
                       maxBins=params.max_bins, stepSize=params.step_size,
                       seed=params.seed, lossType="squared")
    return Pipeline(stages=[finite_inputs(features),
                            feature_assembler([f"x_{c}" for c in features]), gbt])


def train_gbt(train: DataFrame, params: GBTParams = GBTParams(),
              features: list[str] | None = None, label: str = LABEL) -> PipelineModel:
    """Fit the pipeline on plain feature columns and the label.

    Rows whose label is not a finite number cannot be fitted and are left
    out of the fit.
    """
    fit_rows = train.where(F.col(label).isNotNull() & ~F.isnan(label)
                           & (F.abs(label) < F.lit(float("inf"))))
    return gbt_pipeline(params, features, label).fit(fit_rows)


def score(model, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Append the model's prediction to every row, keeping the input columns."""
    out = model.transform(df)
    cols = [c for c in df.columns if c != output and c != "prediction"]
    return out.select(*cols, F.col("prediction").alias(output))


def score_holdout(model, test: DataFrame, keep: list[str], label: str = LABEL) -> DataFrame:
    """Holdout rows with their label beside the prediction."""
    return score(model, test).select(*keep, F.col(label).alias("label"), "prediction")


def error_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_test, rmse, mae and r2 = 1 - mse / population variance of the label.

    One pass over the scored rows; the values equal the regression
    evaluator's rmse and mae.  With no rows the errors are null.
    """
    err = F.col(label) - F.col(prediction)
    mse = F.avg(err * err)
    return scored.agg(
        F.count("*").alias("n_test"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - mse / F.var_pop(F.col(label))).alias("r2"))


def tree_model(model):
    """The regressor stage of a fitted pipeline, or the model itself."""
    if isinstance(model, PipelineModel):
        return model.stages[-1]
    return model


def tree_shape(model) -> tuple[int, int]:
    """Number of trees and maximum depth, as the fitted model reports them."""
    m = tree_model(model)
    return int(m.getNumTrees), int(m.getMaxDepth())


def importances_list(model) -> list[float]:
    """Feature importances of a tree model in feature order."""
    return [float(x) for x in tree_model(model).featureImportances.toArray()]


def importances_frame(spark: SparkSession, model, names: list[str] | None = None) -> DataFrame:
    """One row per feature: position, name and importance."""
    names = list(names or FEATURES)
    values = importances_list(model)
    rows = [(i, names[i] if i < len(names) else f"f{i}", v) for i, v in enumerate(values)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(rows, schema)
