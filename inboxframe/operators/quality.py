"""Data quality checks and deduplication for the message log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when, xxhash64, zeroifnull

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import prefilter_by_keys
from inboxframe.distributed.slicing import sort_key
from inboxframe.functions.messages import (
    INCOMING,
    OUTGOING,
    READ_STATUS,
    has_phone,
    has_gateway_id,
    has_timestamp,
    is_unread,
)
from inboxframe.functions.phones import is_well_formed
from inboxframe.schemas import MESSAGE_COLUMNS


def row_validation_rules() -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when the rule is violated."""
    return {
        "no_id": ~has_gateway_id(),
        "bad_direction": ~col("direction").isin(INCOMING, OUTGOING).eqNullSafe(True),
        "bad_phone": ~is_well_formed(col("phone_number")),
        "no_content": col("message").isNull() | (col("message") == ""),
        "undated": ~has_timestamp(),
        "read_before_received": col("read_at") < col("received_at"),
        "status_mismatch": is_unread() == col("status").eqNullSafe(READ_STATUS),
    }


def check_log_quality(messages: DataFrame) -> DataFrame:
    """Count violating rows per rule, including duplicate rows beyond the first occurrence.

    The first scan shuffles only each row's hash and validation results. Full rows are compared
    only where a hash occurs more than once.
    """
    rules = row_validation_rules()
    row_count = col("count")
    hashed = messages.select(*MESSAGE_COLUMNS, xxhash64(*MESSAGE_COLUMNS).alias("hash"))
    counts = (
        hashed.groupBy(
            "hash", *(is_violated.alias(rule) for rule, is_violated in rules.items())
        )
        .count()
        .groupBy(when(row_count > 1, col("hash")).alias("hash"), *rules)
        .agg(F.sum(row_count).alias("count"))
    )
    counts = materialize(counts, "tallies")
    duplicate_candidates = prefilter_by_keys(hashed, counts.select("hash"))
    duplicate_counts = duplicate_candidates.groupBy(*MESSAGE_COLUMNS).agg(
        (count("*") - 1).alias("surplus")
    )
    violations = {rule: when(col(rule), row_count) for rule in rules} | {
        "repeated_row": "surplus"
    }
    metrics = violations | {"total_rows": row_count}
    return (
        counts.unionByName(duplicate_counts.select("surplus"), allowMissingColumns=True)
        .agg(
            *(zeroifnull(F.sum(column)).alias(name) for name, column in metrics.items())
        )
        .unpivot("total_rows", list(violations), "rule", "bad_rows")
        .select("rule", "bad_rows", "total_rows")
    )


def merge_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by gateway ID, direction and phone number, counting source rows in ``copies``.

    The merged row has the lexicographically greatest text, the earliest timestamps, and the status
    associated with its ``read_at``. Rows with an incomplete key pass through without a shuffle.
    """
    has_dedup_key = has_gateway_id() & col("direction").isNotNull() & has_phone()
    merged = (
        messages.filter(has_dedup_key)
        .groupBy("message_id", "direction", "phone_number")
        .agg(
            F.max("message").alias("message"),
            F.min("received_at").alias("received_at"),
            F.min("read_at").alias("read_at"),
            min_by("status", sort_key(["read_at", "status"])).alias("status"),
            F.max("source").alias("source"),
            count("*").alias("copies"),
        )
    )
    passthrough = messages.filter(~has_dedup_key).select(
        *MESSAGE_COLUMNS, lit(1).alias("copies")
    )
    return merged.unionByName(passthrough)
