"""Manifests match a brute-force Merkle tree, and their proofs detect modified rows."""

from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from inboxframe.llm.manifest import Manifest
from inboxframe.llm.multiproof import TOP_TREE, Multiproof, Node
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import EDGE_CASE_ROWS, make_document, documents
from tests.support import LARGE_DATA_CONFIG, to_multiset

SOURCE_SIZES = {None: 2, "": 1, "a": 3, "b": 4, "hot": 82, "é": 9, "￿": 10, "😀": 1}
ROWS = [
    make_document(
        doc_index * 37 % 101 + 1000 * source_index, f"Text {doc_index}", source
    )
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for doc_index in range(size)
]


def collect_proofs(df, leaf="leaf"):
    rows = df.select("doc_id", leaf, "subroot", "root", "proof").collect()
    return to_multiset([(*row[:-1], tuple(map(tuple, row.proof))) for row in rows])


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    with settings(spark, LARGE_DATA_CONFIG):
        Manifest.write(documents(spark, ROWS), manifest_dir, fan_in=3)
    return Manifest(spark, manifest_dir)


def test_all_proofs_match_brute_force_and_verify(spark, manifest):
    with settings(spark, LARGE_DATA_CONFIG):
        result = manifest.verify(documents(spark, ROWS), per_partition=7).checkpoint()
    assert collect_proofs(result) == to_multiset(
        brute_force.merkle_proofs(ROWS, fan_in=3)
    )
    assert to_multiset(result.select("verified")) == {(True,): len(ROWS)}


def test_proofs_for_sparse_leaf_subset_match_brute_force(manifest):
    proofs_df = manifest.prove(manifest.leaves().filter("doc_id % 9 = 0"))
    expected = [
        row for row in brute_force.merkle_proofs(ROWS, fan_in=3) if row[0] % 9 == 0
    ]
    assert collect_proofs(proofs_df, leaf="digest") == to_multiset(expected)


def test_modified_or_unknown_rows_fail_verification(spark, manifest):
    doc_id, text, lang, source, n_chars = ROWS[20]
    tampered_rows = [
        (doc_id, text.lower(), lang, source, n_chars),
        (doc_id, text, None, source, n_chars),
        (doc_id, text, lang, "a", n_chars),
        (doc_id, text, lang, source, 0),
        (-1, text, lang, source, n_chars),
    ]
    result = manifest.verify(documents(spark, tampered_rows)).select(
        "folded_root", "verified"
    )
    (proof,) = (
        row[-1] for row in brute_force.merkle_proofs(ROWS, 3) if row[0] == doc_id
    )

    def compute_root(row):
        leaf = brute_force.merkle_leaf([row[i] for i in (0, 3, 2, 4, 1)])
        return reduce(
            lambda node, step: brute_force.sha256(node.join(step)), proof, leaf
        )

    assert to_multiset(result) == to_multiset(
        [*((compute_root(row), False) for row in tampered_rows[:-1]), (None, False)]
    )


def test_multiproof_requests_exactly_the_off_path_siblings():
    for positions in combinations(range(11), 3):
        path_nodes = {
            (level, index // 3**level) for index in positions for level in range(3)
        }
        siblings = {
            (level, sibling_index)
            for level, index in path_nodes
            for sibling_index in range((11, 4, 2)[level])
            if sibling_index // 3 == index // 3
        }
        expected = [
            Node(TOP_TREE, 0, 1),
            *(Node(0, *node) for node in siblings - path_nodes),
        ]
        missing = Multiproof(
            [(0, index, 11) for index in positions], trees=2, fan_in=3
        ).missing()
        assert sorted(missing) == sorted(expected)


def test_handles_edge_cases(odd_docs, tmp_path):
    manifest = Manifest.write(odd_docs, str(tmp_path))
    expected = brute_force.merkle_proofs(EDGE_CASE_ROWS)
    assert collect_proofs(
        manifest.prove(manifest.leaves()), leaf="digest"
    ) == to_multiset(expected)
    result = manifest.verify(odd_docs).select("doc_id", "leaf", "verified")
    assert to_multiset(result) == to_multiset([(*row[:2], True) for row in expected])


def test_single_leaf_is_the_root(spark, tmp_path):
    docs = documents(spark, ROWS[:1])
    result = Manifest.write(docs, str(tmp_path)).verify(docs)
    assert to_multiset(
        result.select(col("leaf") == col("root"), F.size("proof"), "verified")
    ) == {(True, 0, True): 1}


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark, no_docs, tmp_path):
    manifest = Manifest.write(no_docs, str(tmp_path))
    assert manifest.header.root is None
    assert manifest.verify(no_docs).isEmpty()
    assert not manifest.verify(documents(spark, ROWS[:1])).first().verified
