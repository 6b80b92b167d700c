"""Models that predict a trip's fare, duration, tip and payment type.

Each ``fit_`` function trains a ``TripModel`` that can be saved and applied to any trips. Each ``predict_`` function is
its backtest: it trains on the older batches and scores the latest ones, as the model would in production.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from farehouse.functions.times import seconds_between
from farehouse.models.features import (
    RATE_CODE_FEATURES,
    TIME_OF_DAY_FEATURES,
    WEEKEND_FEATURE,
    clamp_sql,
    with_features,
)
from farehouse.models.regression import (
    fit_least_squares,
    fit_location_effects,
    fit_robust_regression,
    huber_weight,
    with_location_effect,
)
from farehouse.runtime import MaterializedFrame, literal_table
from farehouse.schema import CARD, CASH
from farehouse.sources.warehouse import Warehouse

# Filters for the trips each model applies to. Values outside these ranges are more likely data errors than real rides.
PLAUSIBLE_DISTANCE_FILTER = "trip_distance > 0 AND trip_distance <= 100"
PLAUSIBLE_FARE_FILTER = (
    f"{PLAUSIBLE_DISTANCE_FILTER} AND fare_amount > 0 AND fare_amount <= 500"
)
PLAUSIBLE_DURATION_FILTER = (
    f"{PLAUSIBLE_DISTANCE_FILTER} AND duration_seconds BETWEEN 60 AND 10800"
)
TIP_ELIGIBLE_FILTER = "fare_amount > 0 AND fare_amount <= 200"
TIP_RECORDED_FILTER = f"payment_type = {CARD} AND tip_amount BETWEEN 0 AND 100"
CARD_OR_CASH_FILTER = f"payment_type IN ({CARD}, {CASH})"

# Long trips spend proportionally less time on congested streets, so traffic terms scale with the square root of distance.
TRIP_FEATURES = [
    "miles",
    "likely_miles",
    "sqrt(likely_miles)",
    *(
        f"sqrt(likely_miles) * {time_feature}"
        for time_feature in (WEEKEND_FEATURE, *TIME_OF_DAY_FEATURES)
    ),
    *(
        f"{rate} * {term}"
        for rate in RATE_CODE_FEATURES
        for term in ("1", "likely_miles", "sqrt(likely_miles)")
    ),
]
TIP_FEATURES = [
    "fare_amount",
    "sqrt(fare_amount)",
    clamp_sql("tolls_amount", 0, 30),
    *(f"fare_amount * {time_feature}" for time_feature in TIME_OF_DAY_FEATURES[:4]),
]
PAYMENT_FEATURES = [
    "int(passenger_count > 1)",
    "ln(1 + likely_miles)",
    WEEKEND_FEATURE,
    *TIME_OF_DAY_FEATURES[:4],
]


@dataclass(frozen=True)
class TripModel:
    """A model stored as a SQL ``formula`` over trip features and the pickup's ``place_effect``; null if untrained."""

    formula: str = "double(NULL)"
    places: MaterializedFrame | None = None

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Return the cleaned input ``trips`` with the prediction added as ``output_col``."""
        features_df = with_features(trips)
        enriched_df = (
            with_location_effect(features_df, self.places)
            if self.places
            else features_df
        )
        return enriched_df.selectExpr(*trips.columns, f"{self.formula} AS {output_col}")

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Publish the model as the tables ``name`` and ``<name>_places``."""
        empty_places_df = literal_table(
            warehouse.spark, {"place": "bigint", "place_effect": "double"}
        )
        tables = {
            name: literal_table(
                warehouse.spark, {"formula": "string"}, [(self.formula,)]
            ),
            f"{name}_places": self.places.frame if self.places else empty_places_df,
        }
        warehouse.publish(replace=warehouse.write_all(tables))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "TripModel":
        places_table = f"{name}_places"
        return cls(
            warehouse.read(name).first().formula,
            MaterializedFrame(
                warehouse.read(places_table), warehouse.rows(places_table)
            ),
        )


def _fit_trip_model(trips: DataFrame, target: str, usual_error: float) -> TripModel:
    if trips.isEmpty():
        return TripModel()
    train_df = with_features(trips)
    formula = fit_robust_regression(train_df, target, TRIP_FEATURES, usual_error)
    residuals_df = train_df.withColumn("residual", expr(f"{target} - {formula}"))
    location_effects = fit_location_effects(
        residuals_df, "residual", huber_weight("residual", usual_error)
    )
    return TripModel(f"greatest({formula} + place_effect, 1D)", location_effects)


def _filter_plausible_duration(trips: DataFrame) -> DataFrame:
    durations_df = trips.withColumn(
        "duration_seconds", seconds_between("pickup_datetime", "dropoff_datetime")
    )
    return durations_df.filter(PLAUSIBLE_DURATION_FILTER)


def fit_fare_model(trips: DataFrame) -> TripModel:
    """Train a fare model on distance, rate code, time and location, aiming for a low absolute error."""
    return _fit_trip_model(
        trips.filter(PLAUSIBLE_FARE_FILTER), "fare_amount", usual_error=0.5
    )


def fit_duration_model(trips: DataFrame) -> TripModel:
    """Train a model of trip duration in seconds, using the same features as the fare model."""
    return _fit_trip_model(
        _filter_plausible_duration(trips), "duration_seconds", usual_error=60
    )


def fit_tips(trips: DataFrame) -> TripModel:
    """Train a tip model on fare, tolls and time of day. Uses only card trips, as meters do not record cash tips."""
    train_df = with_features(
        trips.filter(f"{TIP_ELIGIBLE_FILTER} AND {TIP_RECORDED_FILTER}")
    )
    if train_df.isEmpty():
        return TripModel()
    return TripModel(
        clamp_sql(fit_least_squares(train_df, "tip_amount", TIP_FEATURES), 0, 100)
    )


def fit_card_payments(trips: DataFrame) -> TripModel:
    """Train a card payment probability model. Location is the strongest predictor, so the regression fits its residual."""
    train_df = with_features(trips.filter(CARD_OR_CASH_FILTER)).withColumn(
        "by_card", expr(f"int(payment_type = {CARD})")
    )
    card_count, total_count = train_df.selectExpr(
        "count_if(by_card = 1)", "count(*)"
    ).first()
    base_rate = f"{(card_count + 1) / (total_count + 2)!r}D"
    if not total_count:
        return TripModel(base_rate)
    location_effects = fit_location_effects(train_df, f"by_card - {base_rate}", doubt=8)
    formula = fit_least_squares(
        with_location_effect(train_df, location_effects),
        "by_card - place_effect",
        PAYMENT_FEATURES,
    )
    return TripModel(clamp_sql(f"{formula} + place_effect", 0, 1), location_effects)


def is_held_out(trips: DataFrame, num_batches: int = 3) -> Column:
    """Return a predicate that is true for rows in the latest ``num_batches`` batches of ``trips``."""
    latest_batches = (
        trips.select("batch_id").distinct().orderBy(desc("batch_id")).take(num_batches)
    )
    return col("batch_id") >= min((row.batch_id for row in latest_batches), default=0)


def predict_fares(trips: DataFrame) -> DataFrame:
    """Return the actual and predicted fare for each plausible held-out trip."""
    held_out = is_held_out(trips)
    scored_df = fit_fare_model(trips.filter(~held_out)).predict(
        trips.filter(held_out).filter(PLAUSIBLE_FARE_FILTER), "predicted_fare"
    )
    return scored_df.select("trip_id", "fare_amount", "predicted_fare")


def predict_durations(trips: DataFrame) -> DataFrame:
    """Return the actual and predicted duration for each plausible held-out trip."""
    held_out = is_held_out(trips)
    model = fit_duration_model(trips.filter(~held_out))
    scored_df = model.predict(
        _filter_plausible_duration(trips.filter(held_out)), "predicted_seconds"
    )
    return scored_df.select("trip_id", "duration_seconds", "predicted_seconds")


def predict_tips(trips: DataFrame) -> DataFrame:
    """Return the recorded and predicted tip for each held-out card trip, and an estimate for every cash trip."""
    held_out = is_held_out(trips)
    inference_df = trips.filter(TIP_ELIGIBLE_FILTER).filter(
        (expr(TIP_RECORDED_FILTER) & held_out) | (col("payment_type") == CASH)
    )
    scored_df = fit_tips(trips.filter(~held_out)).predict(inference_df, "predicted_tip")
    recorded_tip = f"if(payment_type = {CARD}, tip_amount, NULL) AS recorded_tip"
    return scored_df.selectExpr(
        "trip_id", "payment_type", recorded_tip, "predicted_tip"
    )


def predict_card_payments(trips: DataFrame) -> DataFrame:
    """Return whether each held-out card or cash trip was paid by card, and the predicted probability."""
    held_out = is_held_out(trips)
    model = fit_card_payments(trips.filter(~held_out))
    scored_df = model.predict(
        trips.filter(held_out).filter(CARD_OR_CASH_FILTER), "card_probability"
    )
    return scored_df.selectExpr(
        "trip_id", f"payment_type = {CARD} AS paid_by_card", "card_probability"
    )
