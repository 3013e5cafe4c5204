"""Day-ahead demand forecasting and peak-day classification, backtested on a holdout period.

Both use a per-zone model of expected demand based on weekday, season, temperature and holidays
inferred from the training data. Holdout days are never used for fitting.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmark.analysis.days import filter_valid_demand, filter_valid_demand_with_weather
from wattmark.feeds import ZONE_DAY
from wattmark.functions.energy import BASE_TEMP_C, PLAUSIBLE_TEMP_C
from wattmark.operators.per_series import apply_per_series

# Knots of the piecewise linear relationship between temperature and demand.
KNOTS_C = np.array([10.0, 13.0, 15.5, 18.0, 20.5, 23.0])
RIDGE_PENALTY = 0.01
IRLS_ITERATIONS = 8
# A training day with an actual-to-expected demand ratio below this is a candidate holiday.
HOLIDAY_RATIO = 0.9
# Lookback window, in days, for the residual level used to correct a forecast.
RECENT_DAYS = 14


def forecast_demand(
    fact_df: DataFrame, holdout_start: dt.date, min_days: int = 365
) -> DataFrame:
    """Forecast demand for each holdout day from weather, calendar features and lagged demand.

    Expected demand is corrected using recent residuals. The baseline, `naive_mwh`, is the demand
    one week earlier. Days without a baseline are dropped, as are zones with fewer than `min_days`
    training days.
    """

    def forecast_zone(pdf: pd.DataFrame) -> pd.DataFrame | None:
        train_mask = pdf["is_training"].to_numpy()
        if train_mask.sum() < min_days:
            return None
        actual = pdf["demand_mwh"].to_numpy()
        expected = _expected_demand(pdf)
        forecasts = expected * np.exp(
            _predict_residuals(np.log(actual / expected), train_mask)
        )
        baseline = pd.Series(actual, pdf["day_number"]).reindex(pdf["day_number"] - 7)
        result = pdf[["local_date"]].assign(
            actual_mwh=actual, naive_mwh=baseline.to_numpy(), forecast_mwh=forecasts
        )
        return result[~train_mask].dropna(subset=["naive_mwh"])

    schema = "local_date date, actual_mwh double, naive_mwh double, forecast_mwh double"
    features_df = _build_features(filter_valid_demand(fact_df), holdout_start)
    return apply_per_series(
        features_df, ["zone_id"], ["day_number"], forecast_zone, schema
    )


def forecast_errors(forecasts_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute percentage error (MAPE) of the `forecast` and `naive` models."""

    def mape(column: str) -> Column:
        return F.avg(100 * F.abs(F.col(column) / F.col("actual_mwh") - 1))

    errors = [mape(f"{name}_mwh").alias(name) for name in ("forecast", "naive")]
    return forecasts_df.agg(*errors).first().asDict()


def classify_peak_days(
    fact_df: DataFrame,
    holdout_start: dt.date,
    min_days: int = 300,
    percentile: int = 90,
) -> DataFrame:
    """Estimate the probability that each holdout day's demand reaches the zone's peak threshold.

    The threshold is a percentile of the zone's training demand. The probability increases with the
    margin of expected demand over the threshold, scaled by the robust standard deviation of the
    training residuals, so it does not depend on holdout demand.
    """

    def classify_zone(pdf: pd.DataFrame) -> pd.DataFrame | None:
        train_mask = pdf["is_training"].to_numpy()
        if train_mask.sum() < min_days:
            return None
        actual = pdf["demand_mwh"].to_numpy()
        expected = _expected_demand(pdf)
        threshold = np.sort(actual[train_mask])[
            (percentile * train_mask.sum() - 1) // 100
        ]
        z_score = np.log(expected / threshold) / _robust_std(
            np.log(actual / expected)[train_mask]
        )
        # Logistic approximation of the standard normal CDF.
        probability = (1 + np.tanh(0.851 * z_score)) / 2
        result = pdf[["local_date"]].assign(
            threshold_mwh=threshold,
            is_peak=actual >= threshold,
            peak_probability=probability,
        )
        return result[~train_mask]

    schema = "local_date date, threshold_mwh double, is_peak boolean, peak_probability double"
    features_df = _build_features(
        filter_valid_demand_with_weather(fact_df), holdout_start
    )
    return apply_per_series(
        features_df, ["zone_id"], ["day_number"], classify_zone, schema
    )


def area_under_roc(predictions_df: DataFrame) -> float | None:
    """Return the ROC AUC of the peak-day predictions, or None if either class is missing."""
    if predictions_df.select("is_peak").distinct().count() < 2:
        return None
    labelled_df = predictions_df.withColumn("label", F.col("is_peak").cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="peak_probability", numBins=0
    )
    return evaluator.evaluate(labelled_df)


def _build_features(daily_df: DataFrame, holdout_start: dt.date) -> DataFrame:
    temperature = F.col("temp_mean_c")
    return daily_df.select(
        *ZONE_DAY,
        "demand_mwh",
        F.when(temperature.between(*PLAUSIBLE_TEMP_C), temperature).alias(
            "temp_mean_c"
        ),
        F.unix_date("local_date").alias("day_number"),
        F.weekday("local_date").alias("weekday"),
        (F.month("local_date") * 100 + F.dayofmonth("local_date")).alias("month_day"),
        (F.col("local_date") < holdout_start).alias("is_training"),
    )


def _expected_demand(pdf: pd.DataFrame) -> np.ndarray:
    """Predict a zone's daily demand (always positive) from weather and calendar features."""
    train_mask = pdf["is_training"].to_numpy()
    actual = pdf["demand_mwh"].to_numpy()
    temperature = pdf["temp_mean_c"].ffill().fillna(BASE_TEMP_C).to_numpy()[:, None]
    year_angle = 2 * np.pi * pdf["day_number"].to_numpy()[:, None] / 365.25 * [1, 2]
    design = np.hstack(
        [
            np.eye(7)[pdf["weekday"]],
            np.sin(year_angle),
            np.cos(year_angle),
            (temperature - BASE_TEMP_C) / 10,
            np.maximum(temperature - KNOTS_C, 0) / 10,
        ]
    )
    median_mwh = np.median(actual[train_mask])
    expected = median_mwh * np.exp(
        _robust_fit(design, np.log(actual / median_mwh), train_mask)
    )

    # Treat a calendar date as a holiday if demand was low on every training workday it fell on.
    is_workday = pdf["weekday"].to_numpy() < 5
    ratios = pd.Series(actual / expected)[train_mask & is_workday]
    max_ratios = ratios.groupby(pdf["month_day"]).max()
    holiday_ratios = max_ratios[max_ratios < HOLIDAY_RATIO]
    is_holiday = is_workday & pdf["month_day"].isin(holiday_ratios.index).to_numpy()
    return np.where(is_holiday, expected * holiday_ratios.median(), expected)


def _predict_residuals(residuals: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Predict each day's residual, log(actual / expected), from the preceding days' residuals."""
    lagged = pd.Series(residuals).shift(fill_value=0.0)
    level = lagged.rolling(RECENT_DAYS, min_periods=1).median()
    # Clip the lag-1 term, since a blackout or holiday does not predict the next day's demand.
    cap = 3 * _robust_std(residuals[train_mask])
    features = np.column_stack([level, (lagged - level).clip(-cap, cap)])
    # A low-resolution meter may be nearly constant in training. Bound the prediction so that its
    # first real step change is not amplified.
    bound = np.abs(features).sum(axis=1)
    return np.clip(_robust_fit(features / cap, residuals, train_mask), -bound, bound)


def _robust_fit(
    design: np.ndarray, targets: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Fit a Huber-weighted ridge regression to the training rows by IRLS and predict all rows."""
    x_train = design[train_mask]
    y_train = targets[train_mask]
    weights = np.ones(len(y_train))
    for _ in range(IRLS_ITERATIONS):
        weighted_xt = x_train.T * weights
        penalised_gram = weighted_xt @ x_train + RIDGE_PENALTY * np.eye(design.shape[1])
        coefficients = np.linalg.solve(penalised_gram, weighted_xt @ y_train)
        residuals = y_train - x_train @ coefficients
        weights = 1 / np.maximum(1, np.abs(residuals) / (1.5 * _robust_std(residuals)))
    return design @ coefficients


def _robust_std(errors: np.ndarray) -> float:
    """Estimate the standard deviation from the median absolute error, with a positive floor."""
    return max(1.4826 * float(np.median(np.abs(errors))), 1e-6)
