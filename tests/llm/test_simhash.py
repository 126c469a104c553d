"""SimHash fingerprints, BK-tree searches and duplicate groups match brute-force results."""

import random

import pyarrow as pa
import pytest

from inboxframe.llm import bk_tree
from inboxframe.llm.bk_tree import BKTree, hamming_distance
from inboxframe.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import EDGE_CASE_ROWS, prose, documents_from_texts
from tests.support import LARGE_DATA_CONFIG, to_multiset


def make_skewed_fingerprints():
    """Generate chains of similar fingerprints; a third of all values differ only in 12 bits."""
    rng, values = random.Random(0), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            values.add(value)
    values |= {value ^ rng.getrandbits(12) << 52 for _ in range(200)}
    return [value - 2**63 for value in values]


def expected_groups(rows):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    labels = brute_force.components(values, brute_force.find_hamming_pairs(values, 2))
    min_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_ids.setdefault(labels[value], doc_id)
    return to_multiset(
        [(doc_id, value, min_ids.get(labels[value])) for doc_id, value in fingerprints]
    )


def actual_groups(docs):
    rows = near_duplicate_groups(docs).collect()
    return to_multiset(
        [(doc_id, value % 2**64, component) for doc_id, value, component in rows]
    )


def test_bk_tree_finds_all_matches_within_radius_and_prunes_search(monkeypatch):
    values, visits = make_skewed_fingerprints(), []
    original_tree = BKTree(values)
    tree = BKTree.restored(original_tree.fingerprints, original_tree.parents)

    def distance_spy(left, right):
        visits.append(right)
        return hamming_distance(left, right)

    monkeypatch.setattr(bk_tree, "hamming_distance", distance_spy)
    for query in values:
        neighbors = {value for value in values if hamming_distance(query, value) <= 2}
        assert set(tree.within(query, 2)) == neighbors
    assert len(visits) < len(values) ** 2 / 4


@pytest.mark.parametrize(
    ("simhash", "conditions"),
    [(SimHash(max_distance=3), {}), (SimHash(shard_size=50), LARGE_DATA_CONFIG)],
    ids=["broadcast trees", "shuffled trees and divided buckets"],
)
def test_hamming_link_components_match_brute_force(spark, simhash, conditions):
    values = make_skewed_fingerprints()
    with settings(spark, conditions):
        links = hamming_links(
            spark.createDataFrame(pa.table({"fingerprint": values})), simhash
        )
        actual = brute_force.components(values, links.collect())
    pairs = brute_force.find_hamming_pairs(values, simhash.max_distance)
    assert actual == brute_force.components(values, pairs)


def test_task_count_is_bounded_by_shuffle_partitions(spark):
    values = [
        random.Random(seed).getrandbits(63) ^ bit
        for seed in range(200)
        for bit in (0, 1)
    ]
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": values}))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        links = hamming_links(fingerprints, SimHash(shard_size=10))
        rows = links.selectExpr("a", "b", "spark_partition_id() AS task").collect()
    assert {row.task for row in rows} == {0, 1, 2}
    assert {row[:2] for row in rows} == {(value | 1, value & ~1) for value in values}


def test_groups_incrementally_edited_documents(spark):
    words = prose(1, words=1000).split()
    texts = [" ".join(words[3 * step :]).upper() for step in range(40)] + [
        prose(2),
        "a b",
    ]
    groups = actual_groups(documents_from_texts(spark, *texts))
    assert groups == expected_groups(enumerate(texts))
    assert len({row[2] for row in groups}) < len({row[1] for row in groups})


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert actual_groups(odd_docs) == expected_groups(row[:2] for row in EDGE_CASE_ROWS)
    assert near_duplicate_groups(no_docs).isEmpty()


def test_deduplication_keeps_one_row_per_group(odd_docs):
    # Rows without words form one group, row 6 duplicates row 5, and row 9 duplicates row 0.
    expected = [
        row for i, row in enumerate(odd_docs.collect()) if i not in (2, 3, 15, 6, 9)
    ]
    assert to_multiset(drop_near_duplicates(odd_docs)) == to_multiset(expected)
