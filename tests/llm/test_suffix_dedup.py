"""Substring deduplication matches a brute-force window lookup regardless of index layout."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from inboxframe.llm import suffix_index, suffix_shards
from inboxframe.llm.suffix_arrays import SuffixArrays
from inboxframe.llm.suffix_dedup import remove_repeated_passages
from inboxframe.llm.suffix_index import SuffixIndex
from inboxframe.llm.suffix_shards import Sharding
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import EDGE_CASE_ROWS, make_document, documents, prose
from tests.support import LARGE_DATA_CONFIG, to_multiset


def assert_equals_brute_force(docs, rows, length=50, **options):
    result = remove_repeated_passages(docs, **options).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.remove_duplicate_substrings([row[:2] for row in rows], length)
    )


def make_overlapping_texts(count):
    """Build documents from overlapping substrings and repeated runs near the length threshold."""
    rng = random.Random(0)
    source = prose(0, words=600)

    def sample_fragment():
        start = rng.randrange(len(source))
        length = rng.randrange(30, 90)
        return rng.choice(
            [source[start : start + length]] * 4 + ["\0" * length, "ab" * length]
        )

    ids = rng.sample(range(-50, 1000), count)
    return [
        make_document(doc_id, "".join(sample_fragment() for _ in range(doc_id % 6)))
        for doc_id in ids
    ]


def make_single_document_batch(spark, doc_id, text):
    return documents(spark, [make_document(doc_id, text)]).withColumn(
        "variant", lit(0).cast("long")
    )


def test_removes_50_byte_match_but_keeps_49_byte_match(spark):
    shared = prose(1).encode("ascii", "ignore").decode()
    texts = [shared, f"<{shared[:49]}>", f"({shared[60:110]})", "xy" * 200]
    docs = documents(spark, [make_document(*row) for row in enumerate(texts)])
    deduplicated = dict(
        remove_repeated_passages(docs, batches=1).select("doc_id", "kept").collect()
    )
    assert [deduplicated[i].decode() for i in range(4)] == [*texts[:2], "()", texts[3]]


def test_handles_many_shards_levels_and_hot_anchors(spark):
    rows = make_overlapping_texts(150)
    with settings(spark, LARGE_DATA_CONFIG):
        assert_equals_brute_force(
            documents(spark, rows), rows, batches=5, shard_bytes=1000
        )


def test_splits_shards_when_hot_anchors_exceed_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffix_index, "MAX_CROWDED_ANCHORS", 1)
    rows = make_overlapping_texts(150)
    index = SuffixIndex.create(
        make_single_document_batch(spark, 0, prose(0)), str(tmp_path), shard_bytes=10
    )
    assert any(index._state.sharding.split)
    assert_equals_brute_force(documents(spark, rows), rows, batches=2, shard_bytes=200)


def test_multi_pass_partitioning_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_shards, "MAX_FAN_OUT", 3)
    assert Sharding(SuffixArrays(), shards=20).strides() == [9, 3, 1]
    rows = make_overlapping_texts(150)
    with settings(spark, LARGE_DATA_CONFIG):
        assert_equals_brute_force(
            documents(spark, rows), rows, batches=2, shard_bytes=1000
        )


def test_avoids_small_blocks_with_millions_of_shards():
    ids = np.arange(1500)
    texts = [prose(doc_id, words=600) for doc_id in ids.tolist()]
    batch = pa.record_batch({"doc_id": ids, "variant": 0 * ids, "text": texts})
    sharding = Sharding(SuffixArrays(), shards=25_000_000)
    assert sharding.strides() == [5000, 1]
    blocks = pa.Table.from_batches(sharding.deal(iter([batch]), stride=5000))
    assert len(blocks) <= 5001
    assert blocks.nbytes < 2.5 * batch["text"].nbytes


def test_partitioning_peak_memory_is_bounded_by_flush_size(monkeypatch):
    monkeypatch.setattr(suffix_shards, "ENTRIES_PER_FLUSH", 100_000)
    ids = np.arange(100)
    letters = np.random.default_rng(0).integers(97, 123, (100, 70_000), "u1")
    batch = pa.record_batch(
        {"doc_id": ids, "variant": 0 * ids, "text": list(map(bytes, letters))}
    )
    sharding = Sharding(SuffixArrays(), shards=16)
    tracemalloc.start()
    num_flushes = sum(1 for _ in sharding.deal(iter([batch])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_flushes > 3
    assert peak_bytes < 3 * 100_000 * sharding.arrays.entry.itemsize


def test_short_matches_over_binary_alphabet(spark):
    rng = random.Random(1)
    rows = [make_document(i, "".join(rng.choices("\0a", k=i % 40))) for i in range(200)]
    options = {"arrays": SuffixArrays(match_bytes=12, anchor_bytes=8), "batches": 2}
    assert_equals_brute_force(documents(spark, rows), rows, length=12, **options)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    long_copy = make_document(9, "Shifted. " + EDGE_CASE_ROWS[4][1])
    docs = odd_docs.unionByName(documents(spark, [long_copy]), allowMissingColumns=True)
    assert_equals_brute_force(docs, [*EDGE_CASE_ROWS, long_copy], batches=2)
    assert remove_repeated_passages(no_docs).isEmpty()


def test_hot_anchor_is_distributed_across_shards():
    texts = [
        f"{prose(seed, 10)}{prose(-1, 10)}{prose(-seed, 10)}" for seed in range(2, 3000)
    ]
    ids = np.arange(len(texts))
    batch = pa.record_batch({"doc_id": ids, "variant": 0 * ids, "text": texts})
    baseline = Sharding(SuffixArrays(), shards=200)
    counts = pa.Table.from_batches(baseline.count_anchors(iter([batch]))).to_pylist()
    hot_anchors = tuple(row["anchor"] for row in counts if row["entries"] > 50)

    def max_shard_fraction(sharding):
        blocks = pa.Table.from_batches(sharding.deal(iter([batch])))
        sizes = [
            len(sharding.arrays.unpacked(block))
            for block in blocks["entries"].to_pylist()
        ]
        return np.bincount(blocks["shard"], sizes).max() / sum(sizes)

    assert max_shard_fraction(baseline) > 0.05
    assert (
        max_shard_fraction(Sharding(baseline.arrays, baseline.shards, hot_anchors))
        < 0.01
    )
    assert (
        max_shard_fraction(Sharding(baseline.arrays, baseline.shards, split=(-1,) * 4))
        < 0.01
    )


def test_merges_equal_sized_levels_without_shuffle(spark, tmp_path, monkeypatch):
    plans, materialize = [], suffix_index.materialize

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(suffix_index, "materialize", materialize_spy)
    index = SuffixIndex.create(
        make_single_document_batch(spark, 0, prose(0)), str(tmp_path), shard_bytes=150
    )
    level_sizes = []
    for doc_id in range(5):
        assert index.add(
            make_single_document_batch(spark, doc_id, prose(doc_id))
        ).isEmpty()
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert len(list(Path(tmp_path).glob("level_*"))) == 2
    assert "Join" in plans[-1] and "Exchange" not in plans[-1]

    reopened = SuffixIndex(spark, str(tmp_path))
    with pytest.raises(ValueError, match="above 4"):
        reopened.add(make_single_document_batch(spark, 4, "late"))
    spans = reopened.add(make_single_document_batch(spark, 5, prose(2)))
    assert spans.agg(F.min("start"), F.max("end")).first() == (
        0,
        len(prose(2).encode()),
    )
