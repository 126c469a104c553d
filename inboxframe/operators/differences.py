"""Change detection between two snapshots of a message log that has no primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import join_salted, prefilter_by_keys
from inboxframe.schemas import MESSAGE_COLUMNS

READ_STATE_COLUMNS = ("read_at", "status")
# Rows that match on these columns are versions of the same message.
KEY_COLUMNS = tuple(name for name in MESSAGE_COLUMNS if name not in READ_STATE_COLUMNS)


def diff_logs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose ``copies_before`` and ``copies_after`` differ.

    ``change`` is ``insert`` or ``delete`` if one snapshot has no version of the message, and
    ``update`` otherwise. Snapshots are first compared using two 64-bit hashes per row. Only the
    versions of changed messages are then shuffled with their text and compared by value.
    """
    snapshots = {"copies_before": before, "copies_after": after}
    old, new = (
        snapshots[side].select(*MESSAGE_COLUMNS, lit(side).alias("side"))
        for side in snapshots
    )
    combined = old.union(new).withColumn("identity", _null_safe_hash(KEY_COLUMNS))
    count_exprs = [count_if(col("side") == side).alias(side) for side in snapshots]
    counts_differ = col("copies_before") != col("copies_after")
    hash_counts = combined.groupBy(
        "identity", _null_safe_hash([*READ_STATE_COLUMNS, *KEY_COLUMNS])
    ).agg(*count_exprs)
    changed_keys = materialize(
        hash_counts.filter(counts_differ).select("identity").distinct(),
        "changed-messages",
    )
    versions = (
        prefilter_by_keys(combined, changed_keys)
        .groupBy(*MESSAGE_COLUMNS)
        .agg(*count_exprs)
    )
    versions = materialize(versions, "versions")
    change_type = (
        when(F.sum("copies_before") == 0, "insert")
        .when(F.sum("copies_after") == 0, "delete")
        .otherwise("update")
    )
    changes_by_key = versions.groupBy(*KEY_COLUMNS).agg(change_type.alias("change"))
    classified = join_salted(
        versions.filter(counts_differ), changes_by_key, KEY_COLUMNS, "inner"
    )
    return classified.select(
        *MESSAGE_COLUMNS, "change", "copies_before", "copies_after"
    )


def _null_safe_hash(columns: Sequence[str]) -> Column:
    """Hash the columns with a null indicator for each, because Spark's hash skips nulls."""
    return xxhash64(*(expr for name in columns for expr in (isnull(name), col(name))))
