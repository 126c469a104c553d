"""Forecast a week of hourly incoming messages as a weekly volume trend times a seasonal profile."""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    make_dt_interval,
    pmod,
    zeroifnull,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.functions.messages import is_incoming
from inboxframe.functions.times import seconds_between, timestamp_literal

HOURS_PER_WEEK = 7 * 24
HALF_LIFE_WEEKS = 26.0
MIN_WEEKS_FOR_TREND = 5


def forecast_traffic(
    messages: DataFrame, cutoff: datetime, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return the ``forecast`` and ``actual_count`` for each hour of the week starting at ``cutoff``.

    Spark aggregates all rows before the cutoff by week and by hour of the week. Each week's weight
    decays exponentially with a half-life of ``half_life_weeks``, so that old patterns fade and
    timestamps that are years off after a clock reset cannot distort the trend.
    """
    if cutoff != cutoff.replace(minute=0, second=0, microsecond=0):
        raise ValueError(f"A forecast starts on the hour, not at {cutoff}")
    counts = materialize(_hourly_counts(messages, cutoff), "hourly-counts")
    forecast = lit(
        _forecast_next_week(counts.filter("hour < 0"), half_life_weeks).ravel().tolist()
    )
    hour = col("hour").cast("int")
    return (
        messages.sparkSession.range(HOURS_PER_WEEK)
        .toDF("hour")
        .join(counts, "hour", "left")
        .select(
            (timestamp_literal(cutoff) + make_dt_interval(hours=hour)).alias(
                "hour_start"
            ),
            zeroifnull("count").alias("actual_count"),
            get(forecast, hour).alias("forecast"),
        )
    )


def _hourly_counts(messages: DataFrame, cutoff: datetime) -> DataFrame:
    """Count incoming messages per ``hour`` relative to the cutoff, through the forecast week."""
    received_at = col("received_at")
    hour = floor(seconds_between(timestamp_literal(cutoff), received_at) / 3600)
    in_range = messages.filter(
        is_incoming() & (received_at < timestamp_literal(cutoff + timedelta(weeks=1)))
    )
    return in_range.groupBy(hour.alias("hour")).count()


def _forecast_next_week(history: DataFrame, half_life_weeks: float) -> np.ndarray:
    """Return next week's expected counts by day and hour."""
    week = floor(col("hour") / HOURS_PER_WEEK)
    observed = np.zeros(HOURS_PER_WEEK)
    weekly_totals = dict(history.groupBy(week).sum("count").collect())
    if not weekly_totals:
        return observed
    # Decimal sums are order-independent, which keeps the forecast deterministic across reruns.
    weight = F.pow(0.5, (max(weekly_totals) - week) / half_life_weeks).cast(
        "decimal(13,12)"
    )
    by_hour = history.groupBy(pmod("hour", HOURS_PER_WEEK)).agg(
        F.sum(weight * col("count"))
    )
    for hour, count in by_hour.collect():
        observed[hour] = count
    return _forecast_weekly_volume(weekly_totals, half_life_weeks) * _weekly_profile(
        observed.reshape(7, 24)
    )


def _forecast_weekly_volume(
    weekly_totals: dict[int, int], half_life_weeks: float
) -> float:
    """Fit a weighted linear trend to the totals of weeks -1, -2, ... and extrapolate to week 0.

    Empty weeks count as zero only after the last observed traffic. Earlier ones are treated as
    gaps in the log. A week after a gap may be partial, which would create a spurious upward trend,
    so it is down-weighted according to its estimated completeness.
    """
    weeks = np.array([*sorted(weekly_totals), *range(max(weekly_totals) + 1, 0)])
    volumes = np.array([weekly_totals.get(week, 0) for week in weeks])
    completeness = np.minimum(volumes / np.maximum(np.append(volumes[1:], 0), 1), 1)
    follows_gap = np.append(True, np.diff(weeks) > 1)
    weights = 0.5 ** ((-1 - weeks) / half_life_weeks) * np.where(
        follows_gap, completeness**2, 1
    )
    degree = 1 if weights.sum() >= MIN_WEEKS_FOR_TREND else 0
    return max(np.polyfit(weeks, volumes, degree, w=np.sqrt(weights))[-1], 0.0)


def _weekly_profile(observed: np.ndarray) -> np.ndarray:
    """Estimate each hour's fraction of weekly traffic.

    Counts are shrunk towards a model with independent day and hour effects, in proportion to how
    much of their deviation from it sampling noise explains.
    """
    total = observed.sum()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / total
    squared_error = np.square(observed - expected).sum()
    observed_weight = 1 - total / squared_error if squared_error > total else 0.0
    return (expected + observed_weight * (observed - expected)) / total
