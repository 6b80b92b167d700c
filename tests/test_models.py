"""Test models for holdout accuracy against simple baselines, target leakage, and handling of edge-case input."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farehouse import Warehouse
from farehouse.models import trip_models
from farehouse.models.anomalies import score_anomalies
from farehouse.models.forecast import forecast_demand
from farehouse.models.hotspots import SERVICE_AREA_FILTER
from farehouse.models.robust_line import (
    FitStalledError,
    fit_fare_lines,
    fit_huber_lines,
)
from farehouse.queries import models
from farehouse.schema import PICKUP_COLUMNS
from farehouse.sources.tables import read_trips
from tests.support import assert_rows_equal, sorted_rows, make_trips_df

VALID_PICKUP_FILTER = "abs(pickup_latitude) <= 90 & abs(pickup_longitude) <= 180 & (pickup_latitude != 0 | pickup_longitude != 0)"


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return read_trips(spark, sample_dir)


@pytest.fixture(scope="module")
def table(trips):
    pdf = trips.toArrow().to_pandas().set_index("trip_id")
    pdf["held_out"] = pdf.batch_id.isin(sorted(pdf.batch_id.unique())[-3:])
    pdf["duration_seconds"] = (
        pdf.dropoff_datetime - pdf.pickup_datetime
    ).dt.total_seconds()
    return pdf


def get_aligned_scores(scored_df, expected_pdf):
    scored_pdf = scored_df.toArrow().to_pandas().set_index("trip_id")
    assert sorted(scored_pdf.index) == sorted(expected_pdf.index)
    return scored_pdf.iloc[:, -1].loc[expected_pdf.index]


@pytest.mark.parametrize(
    ("job", "target", "eligible"),
    [
        (models.fare_model, "fare_amount", "0 < fare_amount <= 500"),
        (
            models.trip_duration_model,
            "duration_seconds",
            "60 <= duration_seconds <= 10800",
        ),
    ],
)
def test_fare_and_duration_models_beat_distance_only_baseline(
    spark, sample_dir, table, job, target, eligible
):
    eligible_trips = table.query(f"0 < trip_distance <= 100 and {eligible}")
    train = eligible_trips[~eligible_trips.held_out]
    holdout = eligible_trips[eligible_trips.held_out]
    baseline = np.polyval(
        np.polyfit(train.trip_distance, train[target], 1), holdout.trip_distance
    )
    mae = (
        (get_aligned_scores(job(spark, sample_dir), holdout) - holdout[target])
        .abs()
        .mean(skipna=False)
    )
    assert mae < 0.8 * (baseline - holdout[target]).abs().mean()


def test_tip_model_beats_flat_rate_baseline(spark, sample_dir, table):
    valid_fares = table.query("0 < fare_amount <= 200")
    card_trips = valid_fares.query("payment_type == 1 and 0 <= tip_amount <= 100")
    train = card_trips[~card_trips.held_out]
    holdout = card_trips[card_trips.held_out]
    expected_trips = valid_fares[
        valid_fares.index.isin(holdout.index) | (valid_fares.payment_type == 2)
    ]
    predicted = get_aligned_scores(models.tip_model(spark, sample_dir), expected_trips)
    baseline = holdout.fare_amount * train.tip_amount.sum() / train.fare_amount.sum()
    assert (predicted >= 0).all()
    assert ((predicted[holdout.index] - holdout.tip_amount) ** 2).mean() < (
        (baseline - holdout.tip_amount) ** 2
    ).mean()


def test_card_payment_model_beats_per_cell_rate_baseline(spark, sample_dir, table):
    pdf = table.query("payment_type in (1, 2)").assign(
        card=lambda df: df.payment_type == 1
    )
    has_valid_pickup = pdf.eval(VALID_PICKUP_FILTER)
    pdf["cell"] = (
        np.floor(pdf.pickup_latitude * 100) * 1e5 + np.floor(pdf.pickup_longitude * 100)
    ).where(has_valid_pickup, 0)
    train_by_cell = pdf[~pdf.held_out].groupby("cell").card
    holdout = pdf[pdf.held_out]
    baseline = holdout.cell.map(
        (train_by_cell.sum() + 1) / (train_by_cell.size() + 2)
    ).fillna(0.5)
    predicted = get_aligned_scores(
        models.card_payment_model(spark, sample_dir), holdout
    )
    assert predicted.between(0, 1).all()
    assert ((predicted - holdout.card) ** 2).mean() < (
        (baseline - holdout.card) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("predict", "secrets"),
    [
        (
            trip_models.predict_fares,
            {
                "fare_amount": "7D",
                "total_amount": "0D",
                "dropoff_datetime": "pickup_datetime",
            },
        ),
        (
            trip_models.predict_durations,
            {
                "fare_amount": "7D",
                "dropoff_datetime": "pickup_datetime + INTERVAL 1 HOUR",
            },
        ),
        (
            trip_models.predict_tips,
            {"tip_amount": "0D", "total_amount": "0D", "payment_type": "1"},
        ),
        (
            trip_models.predict_card_payments,
            {"tip_amount": "0D", "total_amount": "0D", "payment_type": "2"},
        ),
    ],
)
def test_no_target_leakage_from_holdout_trips(trips, table, predict, secrets):
    is_holdout = f"batch_id >= {table[table.held_out].batch_id.min()}"
    masked_df = trips.withColumns(
        {
            name: expr(f"if({is_holdout}, {value}, {name})")
            for name, value in secrets.items()
        }
    )
    before, after = (
        {row[0]: row[-1] for row in sorted_rows(predict(df))}
        for df in (trips, masked_df)
    )
    assert {trip_id: after[trip_id] for trip_id in before} == pytest.approx(
        before, rel=1e-6
    )


@pytest.mark.parametrize(
    "job",
    [
        models.fare_model,
        models.trip_duration_model,
        models.tip_model,
        models.card_payment_model,
    ],
)
def test_predictions_are_finite_on_edge_case_rows(spark, awkward_dir, empty_dir, job):
    predictions = [row[-1] for row in sorted_rows(job(spark, awkward_dir))]
    assert predictions and np.isfinite(predictions).all() and min(predictions) >= 0
    assert job(spark, empty_dir).isEmpty()


def test_predictions_are_null_or_prior_without_training_data(spark):
    single_batch_df = make_trips_df(spark, {})
    for predict in (
        trip_models.predict_fares,
        trip_models.predict_durations,
        trip_models.predict_tips,
    ):
        assert predict(single_batch_df).first()[-1] is None
    assert trip_models.predict_card_payments(single_batch_df).first()[-1] == 0.5


@pytest.mark.parametrize("fit", [trip_models.fit_tips, trip_models.fit_card_payments])
def test_model_save_and_load_preserves_predictions(spark, trips, tmp_path, fit):
    model = fit(trips)
    new_trip_df = make_trips_df(spark, {})
    model.save(Warehouse(spark, tmp_path), "model")
    loaded_model = trip_models.TripModel.load(Warehouse(spark, tmp_path), "model")
    assert_rows_equal(
        loaded_model.predict(new_trip_df, "prediction"),
        model.predict(new_trip_df, "prediction"),
    )


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, sample_dir, trips, table
):
    forecast_df = models.hourly_demand_forecast(spark, sample_dir)
    pdf = forecast_df.toArrow().to_pandas()
    assert (pdf.groupby(["lat_cell", "lon_cell"]).hour_start.nunique() == 168).all()
    valid_pickups = table.query(VALID_PICKUP_FILTER)
    cells = [
        np.floor(valid_pickups[axis] * 20)
        for axis in ("pickup_latitude", "pickup_longitude")
    ]
    counts = (
        valid_pickups.groupby([*cells, valid_pickups.pickup_datetime.dt.floor("h")])
        .size()
        .to_dict()
    )
    known_cells = {key[:2] for key in counts if key[2] < models.BACKTEST_WEEK}
    assert set(zip(pdf.lat_cell, pdf.lon_cell, strict=True)) == known_cells
    for row in pdf.itertuples():
        assert row.actual_trips == counts.get(
            (row.lat_cell, row.lon_cell, row.hour_start), 0
        )
        assert row.trips_week_before == counts.get(
            (row.lat_cell, row.lon_cell, row.hour_start - timedelta(days=7)), 0
        )
    assert (pdf.forecast_trips >= 0).all()
    baseline_error = ((pdf.trips_week_before - pdf.actual_trips) ** 2).sum()
    assert ((pdf.forecast_trips - pdf.actual_trips) ** 2).sum() < 0.7 * baseline_error

    history_df = trips.where(
        f"pickup_datetime < TIMESTAMP_NTZ '{models.BACKTEST_WEEK}'"
    )
    assert_rows_equal(
        forecast_demand(history_df, models.BACKTEST_WEEK).drop("actual_trips"),
        forecast_df.drop("actual_trips"),
    )


def test_forecast_weights_decay_with_age_but_stay_positive(spark):
    cutoff = datetime(2024, 3, 11)
    pickup_times = [
        cutoff - timedelta(weeks=weeks_ago, hours=-hour)
        for hour, weeks_ago in enumerate((1, 20, 100))
    ]
    forecast_df = forecast_demand(
        make_trips_df(spark, *({"pickup_datetime": ts} for ts in pickup_times)), cutoff
    )
    recent, old, oldest, no_history = (
        row.forecast_trips for row in forecast_df.orderBy("hour_start").take(4)
    )
    assert recent > old > oldest > no_history == 0


def test_forecast_is_robust_to_single_hour_spike(spark):
    cutoff = datetime(2024, 3, 11)
    pickup_times = [
        cutoff - timedelta(weeks=weeks_ago) for weeks_ago in (1, 2, 3, 4)
    ] * 3 + [cutoff - timedelta(weeks=2)] * 500
    forecast_df = forecast_demand(
        make_trips_df(spark, *({"pickup_datetime": ts} for ts in pickup_times)), cutoff
    )
    assert 3 <= forecast_df.agg(F.max("forecast_trips")).first()[0] < 6


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_hotspot_centroids_converge_and_beat_busiest_cells_baseline(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    pickups = (
        read_trips(spark, data_dir)
        .where(SERVICE_AREA_FILTER)
        .select(*PICKUP_COLUMNS)
        .toArrow()
        .to_pandas()
    )
    clusters = (
        models.pickup_hotspot_clusters(spark, data_dir)
        .orderBy("cluster_no")
        .toArrow()
        .to_pandas()
    )
    centroids = clusters[["latitude", "longitude"]].to_numpy()

    def squared_distances(points):
        return ((pickups.to_numpy()[:, None] - points) ** 2).sum(axis=2)

    assert len(centroids) == min(
        12, len(pickups.drop_duplicates())
    ) and centroids.tolist() == sorted(centroids.tolist())
    by_cluster = pickups.groupby(squared_distances(centroids).argmin(axis=1))
    assert by_cluster.size().tolist() == clusters.trip_count.tolist()
    assert np.hypot(*(by_cluster.mean().to_numpy() - centroids).T).max() <= 0.001
    assert clusters.squared_error.sum() == pytest.approx(
        squared_distances(centroids).min(axis=1).sum()
    )
    by_cell = pickups.groupby([np.floor(pickups[axis] * 20) for axis in pickups])
    baseline_centroids = (
        by_cell.mean().loc[by_cell.size().nlargest(12).index].to_numpy()
    )
    assert (
        clusters.squared_error.sum()
        <= squared_distances(baseline_centroids).min(axis=1).sum()
    )


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).mean()


def ternary_search_min(objective, low, high):
    for _ in range(70):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return objective(low)


def assert_fits_near_optimal(trips):
    by_rate_code = (
        trips.where("trip_distance > 0 AND fare_amount > 0")
        .toArrow()
        .to_pandas()
        .groupby("rate_code_id")
    )
    fits = {row[0]: row[1:] for row in sorted_rows(fit_fare_lines(trips))}
    assert fits.keys() == {
        rate_code
        for rate_code, group in by_rate_code
        if group.trip_distance.nunique() > 1
    }
    for rate_code, (count, base_fare, per_mile, loss) in fits.items():
        x, y = (
            by_rate_code.get_group(rate_code)[name].to_numpy()
            for name in ("trip_distance", "fare_amount")
        )

        def min_loss_for_slope(slope, x=x, y=y):
            residuals = y - slope * x
            return ternary_search_min(
                lambda intercept: huber_loss(residuals - intercept),
                residuals.min(),
                residuals.max(),
            )

        assert (count, loss) == (
            len(x),
            pytest.approx(huber_loss(y - base_fare - per_mile * x), abs=1e-9),
        )
        assert loss <= 1.001 * ternary_search_min(min_loss_for_slope, -1e4, 1e4) + 1e-4


def test_fare_fits_are_near_optimal_on_sample_trips(trips):
    assert_fits_near_optimal(trips)


def test_fare_fits_are_near_optimal_on_edge_case_distributions(either_way):
    rng = random.Random(5)
    datasets = [
        [(1.0, 5.0), (2.0, 900.0)],
        [(3.0, 5.0), (3.0, 6.0)],
        [(1.0, 8.0)] * 50 + [(1.01, 9.0)],
        [(rng.uniform(1, 9), rng.uniform(1, 900)) for _ in range(40)],
        [
            (miles, 3 + 2.5 * miles + rng.random())
            for miles in np.linspace(0.1, 20, 300).tolist()
        ]
        + [(9999999.0, 8.0)],
    ]
    rows = (
        {"rate_code_id": rate_code, "trip_distance": x, "fare_amount": y}
        for rate_code, points in enumerate(datasets)
        for x, y in points
    )
    assert_fits_near_optimal(make_trips_df(either_way, *rows))


def test_huber_fit_raises_when_tolerance_is_unreachable(spark):
    points_df = spark.range(200).selectExpr(
        "0 AS group", "double(id) AS x", "double(id * id % 17) AS y"
    )
    with pytest.raises(FitStalledError):
        fit_huber_lines(points_df, tolerance=-0.5)


def test_injected_anomalies_are_flagged_with_correct_reason(trips):
    # The anomalies are synthetic: copies of normal trips with one measurement corrupted.
    normal_df = trips.dropna().where(
        "rate_code_id = 1 AND fare_amount BETWEEN 7 AND 14"
    )
    normal_df = normal_df.where("trip_distance BETWEEN 2 AND 2.1")
    anomaly_overrides = {
        "fare": {
            "fare_amount": "fare_amount * 5",
            "total_amount": "total_amount + fare_amount * 4",
        },
        "speed": {"dropoff_datetime": "pickup_datetime + INTERVAL 9 DAYS"},
        "total": {"total_amount": "total_amount + 20"},
    }
    combined_df = trips
    for reason, overrides in anomaly_overrides.items():
        injected = {"trip_id": f"'{reason}:' || trip_id", **overrides}
        combined_df = combined_df.union(
            normal_df.withColumns(
                {name: expr(value) for name, value in injected.items()}
            )
        )
    scored_pdf = score_anomalies(combined_df).toArrow().to_pandas()
    injected = scored_pdf.trip_id.str.extract("^(.*):")[0]
    assert (
        len(scored_pdf) == combined_df.count()
        and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert (scored_pdf.main_reason == injected)[injected.notna()].mean() > 0.95
    assert scored_pdf.needs_review[injected.isna()].mean() < 0.05


@pytest.mark.parametrize(
    "job",
    [
        models.hourly_demand_forecast,
        models.pickup_hotspot_clusters,
        models.robust_fare_line,
        models.trip_anomaly_scores,
    ],
)
def test_unsupervised_jobs_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, job
):
    float_values = [
        value
        for row in sorted_rows(job(spark, awkward_dir))
        for value in row
        if isinstance(value, float)
    ]
    assert float_values and np.isfinite(float_values).all()
    assert job(spark, empty_dir).isEmpty()
