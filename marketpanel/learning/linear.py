"""Fit a linear MLlib model and apply it as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

# Task completion order adds floating-point noise to coefficients. Round them for reproducibility.
DECIMALS = 6


def fit_linear(
    estimator: Estimator,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
) -> str:
    """Fit the estimator and return its linear predictor as SQL over the feature columns."""
    training_df = df.selectExpr(
        *features, f"double({label}) label", f"double({weight}) weight"
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        training_df
    )
    model = estimator.fit(vectors)
    terms = (
        f"{coef:.{DECIMALS}f}D * {name}"
        for name, coef in zip(features, model.coefficients)
    )
    return f"({model.intercept:.{DECIMALS}f}D + {' + '.join(terms)})"
