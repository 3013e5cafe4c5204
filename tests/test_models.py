"""Tests for curves, regressions, clusters and estimates, using brute force and holdout metrics."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.samples import at, day, collect_sorted_rows
from wattmark import cross_checks
from wattmark.analysis import estimates
from wattmark.dashboard.figures import temperature_trend
from wattmark.feeds import Readings
from wattmark.functions.energy import degree_days
from wattmark.models import prediction, queries, seasonality
from wattmark.operators.kmeans import kmeans
from wattmark.sources.inputs import SCHEMAS

HELD_OUT_FROM = day("2024-03-01")


@pytest.fixture(scope="module")
def days() -> pd.DataFrame:
    """Build synthetic daily facts. Zones 1 and 2 are typical; the rest each cover an edge case."""
    rng = np.random.default_rng(11)
    dates = pd.date_range("2023-01-01", periods=500)
    is_weekend = dates.dayofweek >= 5
    seasonal_temps = 17 - 11 * np.cos(np.arange(500) / 58.1) + rng.normal(0, 2.5, 500)

    def make_zone(zone_id, temps, demand=None, num_days=500):
        temps = np.round(temps + np.zeros(500), 2)
        if demand is None:
            base_demand = (
                5000 + 90 * np.maximum(15 - temps, 0) + 140 * np.maximum(temps - 21, 0)
            )
            outage_factor = np.where(rng.random(500) < 0.03, 0.5, 1)
            demand = np.round(
                (base_demand - 700 * is_weekend) * outage_factor
                + rng.normal(0, 50, 500),
                3,
            )
        columns = {"local_date": dates.date, "demand_mwh": demand, "temp_mean_c": temps}
        return pd.DataFrame({"zone_id": zone_id, **columns, "weekend": is_weekend})[
            :num_days
        ]

    zone_with_gaps = make_zone(2, seasonal_temps - 2).drop(range(100, 140))
    zone_with_gaps.loc[::17, "temp_mean_c"] = np.nan
    zone_with_gaps.loc[[5, 6, 7, 450], "demand_mwh"] = [np.nan, 0, -40, np.nan]
    zone_with_gaps.loc[[9, 460], "temp_mean_c"] = -99.9
    edge_case_zones = [
        make_zone(3, np.minimum(seasonal_temps, 17.5), num_days=90),
        make_zone(4, 10.1, num_days=60),
        make_zone(5, np.where(is_weekend, 25.0, 12.0), num_days=90),
        make_zone(6, seasonal_temps, demand=1234.1, num_days=300),
        make_zone(7, seasonal_temps, num_days=29),
        make_zone(8, seasonal_temps, num_days=1),
        make_zone(9, np.round(seasonal_temps / 9) * 9, num_days=200),
    ]
    return pd.concat(
        [make_zone(1, seasonal_temps), zone_with_gaps, *edge_case_zones],
        ignore_index=True,
    )


@pytest.fixture(scope="module")
def fact(frame, days):
    pdf = days.drop(columns="weekend").astype(object).where(days.notna(), None)
    schema = "zone_id long, local_date date, demand_mwh double, temp_mean_c double"
    return frame(schema, *pdf.itertuples(index=False)).withColumns(
        degree_days("temp_mean_c")
    )


def close(*rows, rel=1e-7):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=rel, abs=1e-6)
            if isinstance(value, float)
            else value
        )

    return [tuple(map(approx_if_float, row)) for row in rows]


def filter_valid_days(days: pd.DataFrame) -> pd.DataFrame:
    return days[(days.demand_mwh > 0) & days.temp_mean_c.notna()]


def label(is_weekend: bool) -> str:
    return "Fin de semana" if is_weekend else "Laborable"


def build_design_matrix(zone_days: pd.DataFrame, base_c: float = 18) -> np.ndarray:
    temp_delta = zone_days.temp_mean_c.to_numpy() - base_c
    return np.column_stack(
        [
            temp_delta**0,
            np.maximum(-temp_delta, 0),
            np.maximum(temp_delta, 0),
            zone_days.weekend,
        ]
    )


def regression_cases(days):
    """Yield (zone ID, days, design matrix, predictor mask) for each zone with a unique fit."""
    for zone_id, zone_days in filter_valid_days(days).groupby("zone_id"):
        predictor_mask = np.ptp(build_design_matrix(zone_days), axis=0) > 0
        predictor_mask[0] = True
        design = build_design_matrix(zone_days)[:, predictor_mask]
        if (
            len(zone_days) >= 30
            and np.linalg.matrix_rank(design) == predictor_mask.sum()
        ):
            yield zone_id, zone_days, design, predictor_mask


def pad_coefficients(coefficients, predictor_mask) -> list:
    values = iter(coefficients.tolist())
    return [next(values) if is_used else None for is_used in predictor_mask]


def fit_local_linear(x_hundredths, ys, centre, robustness_weights=1.0) -> float:
    distances = np.abs(x_hundredths - centre)
    bandwidth = np.sort(distances)[min(len(ys), max(2, 3 * len(ys) // 10)) - 1]
    tricube_weights = np.clip(1 - (distances / max(bandwidth, 1)) ** 3, 0, None) ** 3
    weights = np.where(distances == 0, 1, tricube_weights) * robustness_weights
    xs = (x_hundredths - centre) / 100
    mean_x = np.average(xs, weights=weights)
    mean_y = np.average(ys, weights=weights)
    variance = np.average((xs - mean_x) ** 2, weights=weights)
    if variance < 1e-9:
        return mean_y
    return (
        mean_y
        - mean_x * np.average((xs - mean_x) * (ys - mean_y), weights=weights) / variance
    )


def brute_force_trend(days: pd.DataFrame) -> list[tuple]:
    curve = []
    points = days.dropna(subset=["temp_mean_c", "demand_mwh"])
    for (zone_id, is_weekend), group in points.groupby(["zone_id", "weekend"]):
        xs, ys = (
            np.rint(group.temp_mean_c.to_numpy() * 100),
            group.demand_mwh.to_numpy() / 1000,
        )
        robustness_weights = np.ones(len(xs))
        for _ in range(3):
            fitted = {
                x: fit_local_linear(xs, ys, x, robustness_weights) for x in set(xs)
            }
            residuals = np.abs(ys - [fitted[x] for x in xs])
            cutoff = 6 * np.median(residuals)
            if cutoff < 6e-9:
                break
            robustness_weights = np.where(
                residuals >= cutoff, 1e-12, (1 - (residuals / cutoff) ** 2) ** 2
            )
        curve += [
            (zone_id, label(is_weekend), x / 100, y, (xs == x).sum())
            for x, y in fitted.items()
        ]
    return sorted(curve)


def test_temperature_trend_matches_brute_force_lowess(fact, days):
    assert collect_sorted_rows(temperature_trend(fact)) == close(
        *brute_force_trend(days)
    )


def test_pooled_temperature_curve_matches_brute_force_fit(fact, days):
    points = filter_valid_days(days).copy()
    points["y"] = (
        100 * points.demand_mwh / points.groupby("zone_id").demand_mwh.transform("mean")
    )
    expected = []
    for is_weekend, group in points.groupby("weekend"):
        xs = np.rint(group.temp_mean_c.to_numpy() * 100)
        for temp_c in range(-100, 50):
            if (
                count := ((xs >= 100 * temp_c - 50) & (xs < 100 * temp_c + 50)).sum()
            ) >= 30:
                fitted = fit_local_linear(xs, group.y.to_numpy(), 100 * temp_c)
                expected.append((label(is_weekend), temp_c, count, fitted))
    assert len(expected) > 10
    assert collect_sorted_rows(estimates.temperature_curve(fact)) == close(
        *sorted(expected)
    )


def test_calendar_adjustment_matches_grouped_medians(fact, days):
    expected = []
    for _, zone_days in days[days.demand_mwh > 0].groupby("zone_id"):
        if len(zone_days) < 28:
            continue
        weekday = zone_days.local_date.map(dt.date.weekday)
        factor = 1.0
        month = zone_days.local_date.map(lambda date: date.replace(day=1))
        for _ in range(5):
            level = (zone_days.demand_mwh / factor).groupby(month).transform("median")
            weekday_factors = (zone_days.demand_mwh / level).groupby(weekday).median()
            factor = weekday.map(weekday_factors / weekday_factors.mean())
        demand = zone_days.demand_mwh
        expected += zip(
            zone_days.zone_id,
            zone_days.local_date,
            demand,
            level,
            factor,
            demand / factor,
        )
    assert collect_sorted_rows(seasonality.adjust_for_calendar(fact)) == close(
        *expected, rel=1e-12
    )


def test_forecast_does_not_leak_same_day_demand_or_future_data(fact):
    cutoff = day("2024-04-01")
    perturbed_df = fact.withColumns(
        {
            "demand_mwh": F.col("demand_mwh")
            * F.when(F.col("local_date") >= cutoff, 3).otherwise(1),
            "temp_mean_c": F.when(F.col("local_date") <= cutoff, F.col("temp_mean_c")),
        }
    )
    columns = ["local_date", "zone_id", "forecast_mwh"]
    before, after = (
        collect_sorted_rows(prediction.forecast_demand(df, HELD_OUT_FROM), *columns)
        for df in (fact, perturbed_df.repartition(3))
    )
    assert {zone_id for _, zone_id, _ in before} == {1, 2}
    assert all(0 < forecast < math.inf for *_, forecast in before + after)
    assert [row for row in before if row[0] <= cutoff] == [
        row for row in after if row[0] <= cutoff
    ]
    assert before != after


@pytest.mark.parametrize("has_weather", [True, False])
def test_forecasts_stay_in_range_when_training_demand_is_constant(fact, has_weather):
    step_change_df = fact.where("zone_id = 1").withColumns(
        {
            "demand_mwh": F.when(F.col("local_date") < HELD_OUT_FROM, 500.0).otherwise(
                50_000.0
            ),
            "temp_mean_c": F.when(F.lit(has_weather), F.col("temp_mean_c")),
        }
    )
    forecasts = collect_sorted_rows(
        prediction.forecast_demand(step_change_df, HELD_OUT_FROM), "forecast_mwh"
    )
    assert len(forecasts) == 75 and all(
        499 < forecast < 50_001 for (forecast,) in forecasts
    )


def test_peak_probabilities_do_not_leak_held_out_demand_or_future_weather(fact, days):
    cutoff = day("2024-04-01")
    is_held_out = F.col("local_date") >= HELD_OUT_FROM
    factor = F.when(is_held_out, 3).otherwise(1)
    perturbed_df = fact.withColumn("demand_mwh", factor * F.col("demand_mwh"))
    columns = ["local_date", "zone_id", "threshold_mwh", "peak_probability"]
    before, after = (
        collect_sorted_rows(prediction.classify_peak_days(df, HELD_OUT_FROM), *columns)
        for df in (fact, perturbed_df.where(F.col("local_date") <= cutoff))
    )
    assert after == close(*(row for row in before if row[0] <= cutoff), rel=1e-12)
    train_demand = (
        filter_valid_days(days)
        .query("zone_id == 1 and local_date < @HELD_OUT_FROM")
        .demand_mwh
    )
    assert (
        before[0][2] == sorted(train_demand)[math.ceil(9 * len(train_demand) / 10) - 1]
    )


def test_forecasts_beat_seasonal_naive_baseline_on_held_out_days(spark, rough_folder):
    expected_sql = """
        -- uses: metered_days
        SELECT d.zone_id, d.local_date, d.demand_mwh, w.demand_mwh AS naive_mwh FROM metered_days d
        JOIN metered_days w ON w.zone_id = d.zone_id AND w.local_date = d.local_date - 7
        WHERE d.local_date >= '2024-10-01' AND d.zone_id IN (
            SELECT zone_id FROM metered_days WHERE local_date < '2024-10-01'
            GROUP BY ALL HAVING count(*) >= 365)
        ORDER BY ALL
    """
    forecasts = queries.demand_forecast(spark, rough_folder)
    expected = run_sql(
        cross_checks.expand_dependencies(expected_sql.lstrip()), rough_folder
    ).to_pylist()
    assert [row[:4] for row in collect_sorted_rows(forecasts)] == [
        tuple(row.values()) for row in expected
    ]
    errors = prediction.forecast_errors(forecasts)
    assert errors["forecast"] <= 0.8 * errors["naive"]


def test_peak_classifier_meets_minimum_auc_on_held_out_days(spark, rough_folder):
    predictions = queries.peak_day_classifier(spark, rough_folder)
    labels, scores = map(
        np.array, zip(*collect_sorted_rows(predictions, "is_peak", "peak_probability"))
    )
    margins = scores[labels][:, None] - scores[~labels]
    auc = (margins > 0).mean() + (margins == 0).mean() / 2
    assert scores.min() >= 0 and scores.max() <= 1 and auc >= 0.9
    assert prediction.area_under_roc(predictions) == pytest.approx(auc)


@pytest.mark.parametrize("spread", [0.01, 0.3])
def test_kmeans_converges_and_is_independent_of_partitioning(frame, spread):
    rng = np.random.default_rng(4)
    centres = np.repeat(np.eye(4), [400, 150, 40, 10], axis=0)
    points = rng.permutation(centres + rng.normal(0, spread, centres.shape))
    df = frame("id long, point array<double>", *enumerate(points.tolist()))
    result = collect_sorted_rows(kmeans(df, "id", "point", 4))
    assert result == collect_sorted_rows(kmeans(df.repartition(7), "id", "point", 4))

    cluster_ids = np.array([row[2] for row in result])
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3]
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).all()
    assert [row[3] for row in result] == pytest.approx(distances.min(axis=1))
    assert (distances.min(axis=1) ** 2).mean() <= 1.1 * 4 * spread**2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kmeans_assigns_rare_profile_to_its_own_cluster(frame, seed):
    weekend_factors = np.repeat([0.9, 0.85, 0.8, 2.0], [7000, 7000, 5980, 20])
    profiles = np.column_stack(
        [np.ones((len(weekend_factors), 5)), weekend_factors, weekend_factors]
    )
    profiles += np.random.default_rng(seed).normal(0, 0.002, profiles.shape)
    profiles /= profiles.mean(axis=1, keepdims=True)
    df = frame("id long, point array<double>", *enumerate(profiles.tolist()))
    inertia = (
        kmeans(df, "id", "point", 4)
        .agg(F.sum(F.col("centre_distance") ** 2))
        .first()[0]
    )
    assert inertia <= 0.01 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_backtest_scores_beat_baselines(spark, small_folder):
    scores = dict(
        collect_sorted_rows(
            queries.backtest_scores(spark, small_folder), "model_name", "score"
        )
    )
    assert (
        scores["forecast"] < 0.8 * scores["naive"] and scores["peak_classifier"] > 0.9
    )


def test_cluster_count_does_not_exceed_distinct_profiles(fact):
    flat_df = fact.where("zone_id IN (6, 8)")
    seasonal_df = fact.where("zone_id = 1")
    rescaled_flat_df = flat_df.withColumns(
        {"zone_id": F.col("zone_id") - 10, "demand_mwh": F.lit(77.7)}
    )
    clusters = collect_sorted_rows(
        seasonality.profile_clusters(flat_df.union(seasonal_df).union(rescaled_flat_df))
    )
    assert [(row[0], row[2]) for row in clusters] == [(-4, 0), (1, 1), (6, 0)]
    assert clusters[0][1] == [1.0] * 7
    assert (
        sum(clusters[1][1]) == pytest.approx(7)
        and clusters[1][1][4] > 1 > clusters[1][1][5]
    )


def test_approximate_percentiles_are_within_tolerance(spark, frame):
    count = 60_000
    demand = spark.range(1 - 100, count + 1, numPartitions=6).select(
        F.col("id").alias("zone_id"),
        F.lit(day("2024-01-01")).alias("local_date"),
        F.col("id").cast("double").alias("demand_mwh"),
    )
    (row,) = collect_sorted_rows(
        estimates.demand_percentiles(demand, frame(SCHEMAS["zones"], (1, "a", None)))
    )
    assert row[:3] == ("(unknown)", "Laborable", count)
    assert row[3:] == pytest.approx(
        [p * count for p in (0.05, 0.5, 0.95, 0.99)], abs=0.002 * count
    )


def test_approximate_cardinalities_are_within_tolerance_and_ignore_duplicates(
    spark, frame
):
    demand = spark.range(120_000).select(
        (F.col("id") % 2000).alias("zone_id"),
        F.date_add(F.lit(day("2024-01-01")), (F.col("id") / 2000).cast("int")).alias(
            "local_date"
        ),
        F.lit(1.0).alias("demand_mwh"),
    )
    generation = frame(
        SCHEMAS["generation_history"],
        *(
            (1, 1, day("2024-01-01"), name, None, None, None, at("2024-01-02"))
            for name in "aA"
        ),
        (2, 1, day("2024-01-01"), "Total", None, None, None, at("2024-01-02")),
        (3, 1, None, "a", None, None, None, at("2024-01-02")),
    )
    original = Readings(demand, generation, frame(SCHEMAS["weather_history"]))
    duplicated = original.map(lambda df, _: df.union(df).repartition(3))
    original_counts, duplicated_counts = (
        collect_sorted_rows(estimates.history_cardinality(readings))
        for readings in (original, duplicated)
    )
    assert [row[3:] for row in original_counts] == [
        row[3:] for row in duplicated_counts
    ]
    assert original_counts == [
        ("demand", "2024-01", 62_000, pytest.approx(62_000, rel=0.05), 2000),
        ("demand", "2024-02", 58_000, pytest.approx(58_000, rel=0.05), 2000),
        ("demand", "all", 120_000, pytest.approx(120_000, rel=0.05), 2000),
        ("generation", "2024-01", 2, 2, 1),
        ("generation", "all", 2, 2, 1),
    ]
