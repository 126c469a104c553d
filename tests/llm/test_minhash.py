"""MinHash groups match a brute-force pairwise comparison of shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inboxframe.llm import clusters
from inboxframe.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from inboxframe.llm.posting_lists import PostingLists
from inboxframe.llm.queries import minhash_groups
from inboxframe.llm.shingles import shingle_hashes, signature
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    prose,
    documents_from_texts,
)
from tests.support import LARGE_DATA_CONFIG, to_multiset


def edited(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(6)}"
    return " ".join(words)


def make_skewed_corpus():
    """Build a large cluster with outliers, an edit chain, texts sharing a passage and short texts."""
    rng = random.Random(5)
    passage = prose(3, words=50)
    large_cluster = [
        edited(prose(1, words=120), rng.randrange(6), rng) for _ in range(150)
    ]
    edit_chain = [prose(2, words=100)]
    while len(edit_chain) < 40:
        edit_chain.append(edited(edit_chain[-1], 2, rng))
    padded = [
        " ".join([passage, *prose(seed).split()[: seed % 14]])
        for seed in range(100, 160)
    ]
    corpus = [
        *large_cluster,
        *edit_chain,
        *padded,
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("block_bytes", [30_000, 1 << 20])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_bytes):
    corpus = make_skewed_corpus()
    with settings(spark, LARGE_DATA_CONFIG if block_bytes < 1 << 20 else {}):
        groups_df = near_duplicate_groups(
            documents_from_texts(spark, *corpus), MinHash(4, block_bytes=block_bytes)
        )
        assert to_multiset(groups_df) == to_multiset(
            brute_force.jaccard_groups(list(enumerate(corpus)), 4)
        )


def test_report_matches_brute_force_on_generated_documents(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = brute_force.jaccard_groups(rows, 4)
    assert to_multiset(minhash_groups(spark, f"{data_root}/sf0.01")) == to_multiset(
        expected
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50


def test_similarity_threshold_is_inclusive(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    corpus = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 80),
        make_numbered_text("b", 100),
        make_numbered_text("b", 79),
    ]
    groups_df = near_duplicate_groups(
        documents_from_texts(spark, *corpus), MinHash(shingle_words=1)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [0, 0, 2, 3]


def test_handles_edge_cases(odd_docs):
    expected = brute_force.jaccard_groups([row[:2] for row in EDGE_CASE_ROWS], 5)
    assert to_multiset(near_duplicate_groups(odd_docs)) == to_multiset(expected)
    extra_values = ("mine",) * len(CONFLICTING_COLUMN_NAMES)
    deduplicated = [
        row + extra_values
        for row, (*_, is_kept) in zip(EDGE_CASE_ROWS, expected)
        if is_kept
    ]
    assert to_multiset(drop_near_duplicates(odd_docs)) == to_multiset(deduplicated)


@pytest.mark.parametrize("bound", [0, 1000])
def test_single_task_and_contraction_produce_same_clusters(spark, monkeypatch, bound):
    monkeypatch.setattr(clusters, "MAX_LINKS_IN_ONE_TASK", bound)
    nodes_df = spark.range(60, numPartitions=1).selectExpr("id", "id AS cluster")
    edges_df = nodes_df.filter("id % 4 > 0").selectExpr("id AS a", "id * id % 59 AS b")
    merged = dict(clusters.merge_clusters(nodes_df, edges_df).collect())
    expected = brute_force.components(range(60), edges_df.collect())
    assert {node: expected[cluster] for node, cluster in merged.items()} == expected
    assert len(set(merged.values())) == len(set(expected.values()))


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_prefix_and_skip_merging_matches_brute_force_collision_count():
    rng, threshold = np.random.default_rng(1), 25
    signatures = (rng.random((80, 40)) < rng.random((80, 1))) * 40 + np.arange(40)
    is_indexed = np.arange(80) % 5 > 0
    index = PostingLists(pa.array(list(signatures)), is_indexed)
    for probe in range(80):
        collisions = (signatures == signatures[probe]).sum(axis=1)
        matches = index.colliding(probe, np.ones(80, bool), threshold)
        assert sorted(matches) == list(
            np.flatnonzero(is_indexed & (collisions >= threshold))
        )


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    def count_collisions(trial):
        pair = (
            " ".join(f"{trial}w{i}" for i in range(start, start + 90))
            for start in (0, 10)
        )
        left, right = (
            signature(shingle_hashes(text.encode(), 1), 128) for text in pair
        )
        return (left == right).sum()

    counts = np.array(list(map(count_collisions, range(3000))))
    assert counts.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert counts.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert counts.min() >= MinHash().threshold


def test_rejects_config_that_cannot_meet_false_negative_rate():
    with pytest.raises(ValueError, match="more coordinates"):
        MinHash(coordinates=4)
