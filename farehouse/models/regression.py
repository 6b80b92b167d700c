"""Building blocks for the trip models: linear regression and location effects per pickup cell."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from farehouse.functions.geo import neighborhood_cell_ids
from farehouse.operators.skew import lookup_join
from farehouse.runtime import MaterializedFrame, materialize


def huber_weight(residual: str, usual_error: float) -> str:
    """Return SQL for the Huber weight: 1 up to ``usual_error``, then decreasing so that the loss grows linearly."""
    return f"{usual_error}D / greatest(abs({residual}), {usual_error}D)"


def fit_least_squares(
    df: DataFrame, target: str, features: Sequence[str], weight: str = "1D"
) -> str:
    """Fit weighted least squares in one pass over a non-empty ``df``, and return the prediction as a SQL expression.

    Features are also SQL expressions. They must be finite, but may be constant or collinear.
    """
    feature_vector = array_to_vector(
        expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    train_df = df.select(feature_vector, expr(f"double({target})"), expr(weight)).toDF(
        "features", "label", "weight"
    )
    model = GeneralizedLinearRegression(weightCol="weight", regParam=1e-5).fit(train_df)
    coef_feature_pairs = zip(model.coefficients.tolist(), features, strict=True)
    terms = (f"{coef!r}D * ({feature})" for coef, feature in coef_feature_pairs)
    return f"({model.intercept!r}D + {' + '.join(terms)})"


def fit_robust_regression(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    usual_error: float,
    num_refits: int = 2,
) -> str:
    """Fit a Huber regression by iteratively reweighted least squares, down-weighting rows with large residuals."""
    formula = fit_least_squares(df, target, features)
    for _ in range(num_refits):
        formula = fit_least_squares(
            df, target, features, huber_weight(f"{target} - {formula}", usual_error)
        )
    return formula


def fit_location_effects(
    df: DataFrame, residual: str, weight: str = "1D", doubt: int = 20
) -> MaterializedFrame:
    """Compute the mean residual per ``place``, shrunk towards its neighbours' with a prior weight of ``doubt`` trips."""
    totals_df = df.groupBy("place").agg(
        expr(f"sum(({weight}) * ({residual})) AS missed"),
        expr(f"sum({weight}) AS trips"),
    )
    neighbors_df = totals_df.withColumnRenamed("place", "source").withColumn(
        "place", explode(neighborhood_cell_ids("source"))
    )
    prior_mean = f"sum(if(source = place, 0, missed)) / (sum(if(source = place, 0, trips)) + {doubt})"
    smoothed_mean = f"(sum(if(source = place, missed, 0)) + {doubt} * {prior_mean}) / (sum(if(source = place, trips, 0)) + {doubt})"
    return materialize(
        neighbors_df.groupBy("place").agg(expr(f"{smoothed_mean} AS place_effect"))
    )


def with_location_effect(df: DataFrame, effects: MaterializedFrame) -> DataFrame:
    """Add ``place_effect``, defaulting to 0 for cells with no training data nearby."""
    return lookup_join(df, effects.frame, ["place"], table_rows=effects.rows).fillna(
        {"place_effect": 0.0}
    )
