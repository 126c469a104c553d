"""Target sizes are proportional to weights up to each source's cap, and sampling meets them."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from inboxframe.llm import mixing
from inboxframe.llm.corpus import deterministic_uniform
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    uses_python_udf,
)
from tests.support import LARGE_DATA_CONFIG, to_multiset, collect_column


def compute_default_targets(docs):
    return mixing.with_targets(
        mixing.assign_weights_round_robin(mixing.source_sizes(docs))
    )


def compute_targets(spark, sizes_and_weights, **options):
    values = ", ".join(map(str, sizes_and_weights))
    sources_df = spark.sql(f"FROM VALUES {values} AS t(source_size, weight) SELECT *")
    return collect_column(
        mixing.with_targets(sources_df, **options), "target", order_by="source_size"
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The second source only reaches its cap after the first source's excess is redistributed.
    assert compute_targets(spark, [(10, 5), (100, 2), (890, 1)]) == pytest.approx(
        [30, 300, 670]
    )


def test_targets_and_copy_counts_match_reference(spark):
    rows = [
        make_document(i, "w " * (1 + i % 7), f"s{i.bit_length()}") for i in range(500)
    ]
    docs = documents(spark, rows).withColumn(
        "draw", deterministic_uniform(0, "doc_id", "text")
    )
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(text.split())
    uncapped = dict(zip(sorted(sizes), cycle(mixing.DEFAULT_WEIGHTS)))
    targets = {}
    while True:
        per_weight = (sizes.total() - sum(targets.values())) / sum(uncapped.values())
        if not (
            over_cap := [
                name
                for name in uncapped
                if uncapped[name] * per_weight > 3 * sizes[name]
            ]
        ):
            break
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped[source]
    targets |= {source: weight * per_weight for source, weight in uncapped.items()}
    for row in mixing.draw_copies(docs, compute_default_targets(docs)).collect():
        full_copies, fraction = divmod(targets[row.source] / sizes[row.source], 1)
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies == full_copies + (row.draw < fraction)


def test_target_is_zero_for_empty_or_zero_weight_sources(spark):
    assert compute_targets(spark, [(0, 5), (10, 0), (90, 1)]) == pytest.approx(
        [0, 0, 100]
    )


def test_total_is_below_requested_size_when_all_sources_are_capped(spark):
    assert compute_targets(spark, [(10, 1), (20, 1)], share=5.0) == pytest.approx(
        [30, 60]
    )


def test_assigns_weights_round_robin_in_code_point_order_nulls_last(spark):
    names = ["B", "a10", "a2", "\uffff", "😀", None]
    docs = documents(
        spark, [make_document(0, "word", name) for name in reversed(names)]
    )
    weighted_df = mixing.assign_weights_round_robin(mixing.source_sizes(docs))
    assert dict(weighted_df.select("source", "weight").collect()) == dict(
        zip(names, [5, 2, 1] * 2)
    )


def test_sampling_approximates_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["a", "b", "b", None]
    rows = [
        make_document(i, "w " * (1 + i % 7), sources[i % 10]) for i in range(20_000)
    ]
    docs = documents(spark, rows)
    targets_df = compute_default_targets(docs)
    sampled_df = mixing.draw_copies(docs, targets_df)
    totals_df = sampled_df.groupBy("source", "target", "source_size").agg(
        F.sum(col("size") * col("copies")), F.min("copies"), F.max("copies")
    )
    for _, target, size, sampled_size, min_copies, max_copies in totals_df.collect():
        assert sampled_size == pytest.approx(target, rel=0.05)
        assert target / size - 1 < min_copies <= max_copies < target / size + 1
    with settings(spark, LARGE_DATA_CONFIG):
        mixed_df = mixing.mix(docs.repartition(5), targets_df)
        assert to_multiset(mixed_df) == {
            row[:5]: row.copies for row in sampled_df.collect() if row.copies
        }
    assert not uses_python_udf(mixed_df)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    targets_df = compute_default_targets(odd_docs)
    sampled_df = mixing.draw_copies(odd_docs, targets_df)
    sizes = [
        (doc_id, len(brute_force.words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(sampled_df.select("doc_id", "size")) == to_multiset(sizes)
    assert collect_column(sampled_df.filter("source IS NULL"), "copies") == [3, 3]
    mixed = to_multiset(mixing.mix(odd_docs, targets_df))
    assert mixed.keys() <= to_multiset(odd_docs).keys()
    assert mixed.total() == sum(collect_column(sampled_df, "copies"))
    assert mixing.mix(no_docs, compute_default_targets(no_docs)).isEmpty()
