"""Approximate aggregations that use fixed-size sketches to avoid shuffling message rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from inboxframe.functions.messages import has_phone, has_timestamp, is_incoming
from inboxframe.functions.times import day_of, month_label, seconds_between

ACTIVE_WINDOW_DAYS = (1, 7, 30)
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
HEAVY_HITTER_THRESHOLD = 0.005

# 2**15 registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch undercounts by at most 3.5 * total / counters. With this many counters
# per reportable sender, the error is under a tenth of the reporting threshold.
_COUNTERS_PER_HEAVY_HITTER = 40
_REPORT_THRESHOLD_RATIO = 0.9
# Per-partition sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_active_conversations(messages: DataFrame) -> DataFrame:
    """Estimate distinct conversations over the rolling windows ending on each day with traffic.

    One HyperLogLog sketch is built per day and then merged into every window containing that day.
    """
    # Numbers are hashed because the sketch would skip the empty string.
    sketch = hll_sketch_agg(xxhash64("phone_number"), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        messages.filter(has_phone() & has_timestamp())
        .groupBy(day_of(col("received_at")).alias("day"))
        .agg(sketch.alias("sketch"))
    )

    def estimate_active_count(window_days: int) -> Column:
        merged = hll_union_agg(when(col("age") < window_days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"active_{window_days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("day", col("age")).alias("day"))
        .agg(
            F.min("age").alias("youngest"),
            *map(estimate_active_count, ACTIVE_WINDOW_DAYS),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_read_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate read delay quantiles for incoming messages, by month received and overall."""
    delays = messages.filter(
        is_incoming() & (col("read_at") >= col("received_at"))
    ).select(
        month_label(col("received_at")).alias("month"),
        seconds_between(col("received_at"), col("read_at")).alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        delays.rollup("month")
        .agg(count("*").alias("read_count"), quantiles.alias("quantiles"))
        .select(
            coalesce("month", lit("all")).alias("period"),
            "read_count",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find all numbers with at least ``min_share`` of incoming messages, none below 80% of it."""
    if not 0 < min_share <= 1:
        raise ValueError(f"A share must be above 0 and at most 1, not {min_share}")
    num_counters = int(_COUNTERS_PER_HEAVY_HITTER / min_share)
    top_k = int(2 / min_share)
    sketches = (
        messages.filter(is_incoming() & has_phone())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("incoming"),
            expr(f"approx_top_k_accumulate(phone_number, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("incoming").alias("total_incoming"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    senders = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        senders.alias("phone_number", "estimated_count"), "total_incoming"
    ).filter(
        col("estimated_count")
        >= col("total_incoming") * (min_share * _REPORT_THRESHOLD_RATIO)
    )
