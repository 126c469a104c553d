"""Skew-resistant operators match their standard equivalents and distribute work across tasks."""

import math
import random
from fractions import Fraction
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    sort_array,
    spark_partition_id,
    zeroifnull,
)

from inboxframe.distributed import joins, ordered, timelines
from inboxframe.distributed.checkpoints import (
    CHECKPOINT_SETTING,
    materialize,
    new_result_path,
    scratch_scope,
    session_scratch,
    get_checkpoint_dir,
)
from inboxframe.distributed.components import connected_components
from inboxframe.distributed.concurrency import run_concurrently
from inboxframe.distributed.ranking import exact_quantiles
from inboxframe.distributed.slicing import SLICE
from inboxframe.distributed.timelines import get_last_active_rows, with_next_event
from inboxframe.session import settings
from inboxframe.sources.tables import write_table
from tests.support import LARGE_DATA_CONFIG, to_multiset, collect_column

NUM_ROWS = 6000
# In each scenario, a third of the rows share one hot key.
SKEW_SCENARIOS = {
    "distinct times": ("'busy'", "id", "id"),
    "null key": ("NULL", "id", "id"),
    "one time": ("'busy'", "7", "id"),
    "no time": ("'busy'", "NULL", "id"),
    "exact copies": ("'busy'", "7", "7"),
}


def make_skewed_df(spark, scenario="distinct times"):
    key, time, value = SKEW_SCENARIOS[scenario]
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        f"if(id % 3 = 0, {key}, string(id % 101)) AS key",
        f"if(id % 3 = 0, {time}, nullif(id % 17, 0)) AS time",
        f"if(id % 3 = 0, {value}, nullif(id % 5, 0)) AS value",
    )


@pytest.mark.parametrize("shape", SKEW_SCENARIOS)
def test_sliced_windows_match_native_windows_with_bounded_slice_size(spark, shape):
    df = make_skewed_df(spark, shape)
    value = col("value")
    order = ["time", "value"]
    groups = ordered.build_ordered_groups(df, ["key"], order)
    assert (
        max(collect_column(groups.sliced.groupBy("key", SLICE).count(), "count"))
        < NUM_ROWS / 12
    )
    sliced = groups.add(
        number=ordered.running_count(),
        total=ordered.running_sum(value),
        highest=ordered.running_max(value),
        before=ordered.previous_value(value),
        after=ordered.next_value(value),
        lowest=ordered.reverse_running_min(value),
    )
    window = Window.partitionBy("key").orderBy(ordered.ascending(order))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select(
        "*",
        row_number().over(window),
        zeroifnull(F.sum(value).over(running_window)),
        F.max(value).over(running_window),
        lag(value).over(window),
        lead(value).over(window),
        F.min(value).over(window.rowsBetween(0, Window.unboundedFollowing)),
    )
    assert to_multiset(sliced.rows) == to_multiset(expected)


@pytest.mark.parametrize(("bound", "is_broadcast"), [(1 << 20, True), (1000, False)])
def test_strings_are_broadcast_across_slices_only_within_size_limit(
    spark, monkeypatch, capsys, bound, is_broadcast
):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_BYTES", bound)
    df = make_skewed_df(spark)
    order = ["time", "value"]
    text = repeat(col("value").cast("string"), 100)
    sliced = ordered.build_ordered_groups(df, ["key"], order).add(
        before=ordered.previous_value(text)
    )
    sliced.rows.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast
    window = Window.partitionBy("key").orderBy(ordered.ascending(order))
    assert to_multiset(sliced.rows) == to_multiset(
        df.select("*", lag(text).over(window))
    )


@pytest.mark.parametrize("shape", ["null key", "exact copies"])
def test_lookup_matches_left_join_and_distributes_hot_key(spark, shape):
    df = make_skewed_df(spark, shape)
    lookup_df = df.filter("key IS NULL OR key <> '1'").groupBy("key").count()
    with settings(spark, LARGE_DATA_CONFIG | {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.lookup(df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        hot_key_tasks = set(
            collect_column(joined.filter("key IS NULL OR key = 'busy'"), "task")
        )
        assert to_multiset(joined.drop("task")) == to_multiset(
            df.join(lookup_df, "key", "left")
        )
    assert len(hot_key_tasks) > 2


def test_skewed_lookup_matches_left_join_and_distributes_hot_key(spark):
    df = spark.createDataFrame(
        [("busy", 1), ("1", 2), ("absent", 3), (None, 4)], ["key", "n"]
    )
    with settings(spark, LARGE_DATA_CONFIG):
        joined = joins.join_skewed_lookup(df, make_skewed_df(spark), ["key"])
        assert to_multiset(joined) == to_multiset(
            df.join(make_skewed_df(spark), "key", "left")
        )
        with_partition_id = joined.withColumn("task", spark_partition_id())
        assert (
            len(set(collect_column(with_partition_id.filter("key = 'busy'"), "task")))
            > 1
        )


def test_filter_by_keys_is_exact_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    df = make_skewed_df(spark, "null key")
    predicate = "key IS NULL OR key < '4'"
    with settings(spark, LARGE_DATA_CONFIG):
        actual = joins.filter_by_keys(df, df.filter(predicate).select("key"))
        assert to_multiset(actual) == to_multiset(df.filter(predicate))


def test_slices_stay_ordered_with_thousands_of_boundaries(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1500"}):
        groups = ordered.build_ordered_groups(
            spark.range(100_000, numPartitions=1), [], ["id"]
        )
    slices = collect_column(groups.sliced, SLICE, order_by="id")
    assert slices == sorted(slices)
    assert len(set(slices)) > 2000


def test_last_rows_respect_per_group_limits(spark):
    limits = spark.createDataFrame(
        [("busy", 450), ("1", 0), ("absent", 3)], "key string, size int"
    )
    groups = ordered.build_ordered_groups(make_skewed_df(spark), ["key"], ["time"])
    actual = groups.last(col("size"), only=limits).select("time", "position", "recency")
    times = range(0, NUM_ROWS, 3)[-450:]
    assert to_multiset(actual) == to_multiset(
        [(time, index + 1, 450 - index) for index, time in enumerate(times)]
    )


def test_sort_with_position_numbers_rows_across_partitions(spark):
    with settings(spark, LARGE_DATA_CONFIG):
        table = ordered.sort_with_position(spark.range(500), [desc("id")])
    assert table.sliced.select(SLICE).distinct().count() > 1
    assert table.rows.collect() == [
        (500 - position, position) for position in range(1, 501)
    ]
    totals = table.add(total=ordered.running_sum(col("position"))).rows
    assert collect_column(totals, "total", "position") == [
        n * (n + 1) // 2 for n in range(1, 501)
    ]


def test_exact_quantiles(spark):
    df = make_skewed_df(spark).dropna()
    quantiles = {"half": Fraction(1, 2), "most": Fraction(19, 20)}
    times_by_key = df.groupBy("key").agg(sort_array(collect_list("time"))).collect()
    expected = [
        (
            key,
            len(times),
            *(times[math.ceil(q * len(times)) - 1] for q in quantiles.values()),
        )
        for key, times in times_by_key
    ]
    assert to_multiset(exact_quantiles(df, ["key"], "time", quantiles)) == to_multiset(
        expected
    )


def test_next_event_matches_equal_timestamps_but_not_null_keys(spark):
    schema = "key string, time int"
    df = spark.createDataFrame(
        [(None, 1), *(("a", time) for time in range(40))], schema
    )
    events = spark.createDataFrame([(None, 2), ("a", 3), ("a", 30), ("b", 35)], schema)
    joined = with_next_event(df, events, ["key"], ["time"], next_time=col("time"))
    next_times = [3] * 4 + [30] * 27 + [None] * 9
    expected = [("a", time, next_time) for time, next_time in enumerate(next_times)]
    assert to_multiset(joined) == to_multiset([(None, 1, None), *expected])


def test_range_join_across_block_and_stride_boundaries(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCKS_PER_STRIDE", 2)
    ranges = [(1, 0), (5, 5), (127, 128), (100, 900)]
    ranges_df = spark.createDataFrame(ranges, "low long, high long")
    joined = joins.join_range(
        ranges_df, spark.range(1000), [], "id", col("low"), col("high")
    )
    expected = [
        (low, high, row_id) for low, high in ranges for row_id in range(low, high + 1)
    ]
    assert to_multiset(joined) == to_multiset(expected)


@pytest.mark.parametrize("steps", [32, 45])
def test_last_active_rows_match_brute_force(spark, steps):
    rng = random.Random(steps)
    spans = [
        (rank, *sorted(rng.choices(range(1, steps + 1), k=2))) for rank in range(80)
    ]
    queries = [(step, rng.choice([0, 1, 3, 10**10])) for step in range(1, steps + 1)]
    expected = [
        (step, index + 1, rank)
        for step, limit in queries
        for index, rank in enumerate(
            r for r, first, last in spans[::-1] if first <= step <= last
        )
        if index < limit
    ]
    actual = get_last_active_rows(
        spark.createDataFrame(spans, "rank int, first_step long, last_step long"),
        spark.createDataFrame(queries, "step long, limit long"),
        keys=[],
        order=["rank"],
        steps=steps,
    )
    assert to_multiset(actual.select("step", "recency", "rank")) == to_multiset(
        expected
    )


def test_last_active_rows_are_numbered_across_bundles(spark, monkeypatch):
    monkeypatch.setattr(timelines, "ROWS_PER_BUNDLE", 4)
    rng, steps = random.Random(0), 70
    labels = [None, "a", "b", "long" * 2000]
    spans = [
        (
            rng.choice("xxy"),
            rank,
            rng.choice(labels),
            *sorted(rng.choices(range(1, 71), k=2)),
        )
        for rank in range(300)
    ]
    limits = [0, 1, 3, 8, 21, 10**10]
    queries = [
        (rng.choice("xxyz"), step, rng.choice(limits)) for step in range(1, steps + 1)
    ]
    expected = []
    for key, step, limit in queries:
        rows = [
            span
            for span in spans[::-1]
            if span[0] == key and span[3] <= step <= span[4]
        ]
        rows, previous_label = rows[:limit], None
        for index, (_, rank, label, *_) in enumerate(rows):
            expected.append((step, rank, index + 1, len(rows) - index, previous_label))
            previous_label = label
    span_schema = "key string, rank int, label string, first_step long, last_step long"
    with settings(spark, LARGE_DATA_CONFIG):
        actual = get_last_active_rows(
            spark.createDataFrame(spans, span_schema),
            spark.createDataFrame(queries, "key string, step long, limit long"),
            keys=["key"],
            order=["rank"],
            steps=steps,
            above="label",
        )
        assert to_multiset(
            actual.select("step", "rank", "recency", "position", "above")
        ) == to_multiset(expected)


def test_unbounded_active_row_queries_write_under_one_scratch_byte_per_result_row(
    spark,
):
    get_checkpoint_dir(spark)
    roots = spark.sparkContext.getCheckpointDir(), session_scratch(spark)

    def list_part_files():
        return {
            file
            for root in roots
            for file in Path(root.removeprefix("file:")).rglob("part-*")
        }

    num_rows = 5000
    steps = 200
    existing_files = list_part_files()
    spans = spark.range(num_rows).withColumns(
        {"first_step": lit(1), "last_step": lit(steps)}
    )
    queries = spark.range(1, steps + 1).toDF("step").withColumn("limit", lit(10**10))
    actual = get_last_active_rows(spans, queries, keys=[], order=["id"], steps=steps)
    assert actual.filter(col("position") == col("id") + 1).count() == num_rows * steps
    assert (
        sum(file.stat().st_size for file in list_part_files() - existing_files)
        < num_rows * steps
    )


def test_connected_components_of_chain_star_and_ring(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    ring = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    labels = connected_components(
        spark.createDataFrame(chain + star + ring, "a int, b int")
    )
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    expected = [(0, 300, 301), (1000, 1199, 200), (2000, 2002, 3)]
    assert to_multiset(component_stats.drop("component")) == to_multiset(expected)


def test_result_paths_are_unique_and_under_checkpoint_dir(spark):
    result_path = new_result_path(spark, "trial")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert result_path.startswith(checkpoint_dir)
    assert result_path != new_result_path(spark, "trial")


def test_scratch_scope_deletes_only_its_own_temporary_files(spark):
    outer_df = materialize(spark.range(1), "trial")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda name: materialize(spark.range(1), name), ["trial"]
        )
        result_df = write_table(scoped_df, new_result_path(spark, "trial"), "copy")
        files = [
            Path.from_uri(df.inputFiles()[0]) for df in (outer_df, scoped_df, result_df)
        ]
    assert [file.exists() for file in files] == [True, False, True]


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_result_path(session, "trial")


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        joins.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])
