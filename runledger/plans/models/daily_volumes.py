"""Daily row count forecasts per account, used to detect incomplete loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import or_default
from runledger.functions.times import DAY, as_date, date_range, within_days
from runledger.plans.period import FIRST_DAY, LAST_DAY
from runledger.sources.tables import read_table
from runledger.workspace import checkpointed


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    horizon_days: int = 7,
) -> DataFrame:
    """Return predicted and actual row counts per account for the last `horizon_days` of the date range.

    The model is trained on the earlier days. Per-account counts are too noisy to estimate trend or weekly
    seasonality, so both are fitted to the daily totals across all accounts. The forecast is then allocated to each
    account by its historical share of rows.
    """
    forecast_days = date_range(last - (horizon_days - 1) * DAY, last)
    facts = read_table(spark, data_dir, "daily_facts").filter(
        within_days("ts", first, last)
    )
    account_days = facts.dropna(subset=["account_id"]).groupBy(
        "account_id", as_date("ts").alias("ds")
    )
    volumes = checkpointed(
        account_days.agg(F.count_distinct("write_seq").alias("rows"))
    )
    history = volumes.filter(F.col("ds") < forecast_days[0])

    totals = dict(history.groupBy("ds").agg(F.sum("rows")).collect())
    scale_factors = [
        total / max(sum(totals.values()), 1)
        for total in forecast_totals(totals, forecast_days)
    ]
    account_totals = history.groupBy("account_id").agg(F.sum("rows").alias("past_rows"))
    daily_factors = F.inline(
        F.arrays_zip(F.lit(forecast_days), F.lit(scale_factors))
    ).alias("ds", "per_past_row")
    forecast = account_totals.select("*", daily_factors)
    return forecast.join(
        volumes.filter(F.col("ds") >= forecast_days[0]), ["account_id", "ds"], "left"
    ).select(
        "account_id",
        "ds",
        or_default("rows", 0).alias("actual_rows"),
        (F.col("past_rows") * F.col("per_past_row")).alias("predicted_rows"),
    )


def forecast_totals(
    totals: Mapping[date, int], forecast_days: Sequence[date]
) -> list[float]:
    """Forecast from positive daily totals using a log-linear trend with day-of-week seasonality.

    Days without data are treated as outages rather than zero demand and are excluded from the fit. A small ridge
    penalty stabilises the fit on short histories by shrinking the trend and weekday effects towards zero.
    """
    if not totals:
        return [0.0] * len(forecast_days)
    training_days = sorted(totals)
    mean_ordinal = np.mean([day.toordinal() for day in training_days])

    def build_design_matrix(days: Sequence[date]) -> np.ndarray:
        return np.array(
            [
                [1.0, (day.toordinal() - mean_ordinal) / 28, *np.eye(7)[day.weekday()]]
                for day in days
            ]
        )

    features = build_design_matrix(training_days)
    log_totals = np.log([totals[day] for day in training_days])
    weights = np.linalg.solve(
        features.T @ features + np.diag([0.0] + [0.1] * 8), features.T @ log_totals
    )
    return np.exp(build_design_matrix(forecast_days) @ weights).tolist()
