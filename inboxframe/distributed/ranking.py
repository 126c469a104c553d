"""Top-k and exact quantiles per group."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from inboxframe.distributed.ordered import descending, build_ordered_groups

_MAX_BIGINT = 2**63 - 1


def validate_limit(limit: int | float) -> int:
    """Return ``limit`` as an int, raising ``ValueError`` unless it is a non-negative integer."""
    is_number = isinstance(limit, int | float) and not isinstance(limit, bool)
    if not is_number or not 0 <= limit <= _MAX_BIGINT or limit != int(limit):
        raise ValueError(f"A limit must be a whole, non-negative number, not {limit!r}")
    return int(limit)


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows of each group, or of the whole table if ``keys`` is empty.

    Adds ``recency``, the row number from the end, and ``position``, the row number from the first
    retained row. Spark applies small limits in each task before the shuffle, which trims large
    groups early. For limits above its window group limit threshold, the groups are sliced instead.
    """
    limit = validate_limit(limit)
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return build_ordered_groups(df, keys, order).last(lit(limit))
    if not keys:
        df = df.orderBy(descending(order)).limit(limit)
    window = Window.partitionBy(*keys)
    recency = row_number().over(window.orderBy(descending(order)))
    return (
        df.withColumn("recency", recency)
        .filter(col("recency") <= limit)
        .withColumn("recency", col("recency").cast("long"))
        .withColumn("position", F.count("*").over(window) - col("recency") + 1)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: dict[str, Fraction]
) -> DataFrame:
    """Return each group's ``value_count`` and the value at rank ``ceil(q * n)`` per quantile q."""
    no_limit = lit(_MAX_BIGINT)
    ranked_df = build_ordered_groups(df.select(*keys, column), keys, [column]).last(
        no_limit
    )
    rank = col("position")
    count = col("position") + col("recency") - 1
    quantile_exprs = (
        F.min(when(rank * q.denominator >= count * q.numerator, col(column))).alias(
            name
        )
        for name, q in quantiles.items()
    )
    return ranked_df.groupBy(*keys).agg(
        F.count("*").alias("value_count"), *quantile_exprs
    )
