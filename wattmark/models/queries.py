"""Queries that fit each model to the historical data in an input directory."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from wattmark.dashboard.figures import monthly_renewable_share
from wattmark.feeds import DEMAND
from wattmark.models import prediction, seasonality
from wattmark.plans.entries import read_current
from wattmark.plans.gold import read_daily_fact
from wattmark.scratch import staged

logger = logging.getLogger(__name__)

FORECAST_HOLDOUT_START = dt.date(2024, 10, 1)
PEAK_HOLDOUT_START = dt.date(2024, 7, 1)


def calendar_adjusted_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each zone's weekday-adjusted demand, with its monthly levels and weekday factors."""
    return seasonality.adjust_for_calendar(read_current(spark, input_dir, DEMAND))


def renewable_share_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the seasonally adjusted trend in each zone's renewable share."""
    return seasonality.share_trend(
        monthly_renewable_share(read_daily_fact(spark, input_dir))
    )


def zone_profile_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group zones into four clusters by their weekday demand profile."""
    return seasonality.profile_clusters(read_current(spark, input_dir, DEMAND))


def demand_forecast(
    spark: SparkSession, input_dir: str, holdout_start: dt.date = FORECAST_HOLDOUT_START
) -> DataFrame:
    """Return day-ahead forecasts for the holdout period and log the model and baseline MAPE."""
    df = staged(
        prediction.forecast_demand(read_daily_fact(spark, input_dir), holdout_start)
    )
    errors = prediction.forecast_errors(df)
    logger.info("Held-out mean absolute percentage errors: %s", errors)
    return df


def peak_day_classifier(
    spark: SparkSession, input_dir: str, holdout_start: dt.date = PEAK_HOLDOUT_START
) -> DataFrame:
    """Return the probability of peak demand for each holdout day and log the ROC AUC."""
    df = staged(
        prediction.classify_peak_days(read_daily_fact(spark, input_dir), holdout_start)
    )
    logger.info("Held-out area under the ROC curve: %s", prediction.area_under_roc(df))
    return df


def backtest_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return holdout metrics for the forecast, its naive baseline and the peak classifier."""
    fact_df = staged(read_daily_fact(spark, input_dir))
    errors = prediction.forecast_errors(
        prediction.forecast_demand(fact_df, FORECAST_HOLDOUT_START)
    )
    auc = prediction.area_under_roc(
        staged(prediction.classify_peak_days(fact_df, PEAK_HOLDOUT_START))
    )
    scores = [
        (model, "mean_absolute_error_pct", error) for model, error in errors.items()
    ]
    scores.append(("peak_classifier", "area_under_roc", auc))
    return spark.createDataFrame(
        scores, "model_name string, metric string, score double"
    )
