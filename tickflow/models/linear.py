"""Least-squares regression with plain weights, so scoring only requires a column expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"


def fit_weights(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, default: float
) -> dict[str, float]:
    """Fit the feature weights and `INTERCEPT`. If `df` is empty, return only an intercept equal to `default`."""
    if df.isEmpty():
        return {INTERCEPT: default}
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    model = LinearRegression(labelCol=label_col, solver="normal").fit(assembled_df)
    return {
        INTERCEPT: model.intercept,
        **dict(zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)),
    }


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the linear prediction: the intercept plus the weighted sum of the feature columns."""
    return sum(
        F.lit(weight) if name == INTERCEPT else F.col(name) * weight
        for name, weight in weights.items()
    )
