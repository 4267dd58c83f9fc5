"""Ridge regression helpers shared by the population and terrain models."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def fit_ridge(train_df: DataFrame, reg_param: float) -> LinearRegressionModel | None:
    """Regress `label` on the `features` array using the normal equations; None for empty input."""
    if train_df.isEmpty():
        return None
    vectors = train_df.select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    return LinearRegression(regParam=reg_param, solver="normal").fit(vectors)


def prediction(model: LinearRegressionModel | None) -> Column:
    """Return a column expression that applies the model to the `features` array; 0 without a model."""
    if model is None:
        return lit(0.0)
    weights = model.coefficients.toArray()
    terms = (f"{weight}D * features[{index}]" for index, weight in enumerate(weights))
    return expr(" + ".join(terms)) + model.intercept
