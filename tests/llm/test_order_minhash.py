"""Order MinHash signatures match a reference, and their similarity tracks edit distance."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from inboxframe.llm.hashing import mix64
from inboxframe.llm.order_minhash import (
    OrderMinHash,
    as_hex,
    signature_similarity,
    with_signatures,
)
from tests.llm.odd_corpus import EDGE_CASE_ROWS, prose

HIGH_PRECISION_SCHEME = OrderMinHash(slots=512)


def hash_value(value):
    return int(mix64(np.uint64([value]))[0])


def reference_signature(text, scheme):
    padded = text + b"\xff" * 20
    kmer_counts = Counter()
    items = []
    for position in range(max(len(text), scheme.tuple_size)):
        kmer = hash_value(
            int.from_bytes(padded[position : position + scheme.kmer_bytes], "little")
        )
        items.append((hash_value(kmer >> 32 << 32 | kmer_counts[kmer]), position, kmer))
        kmer_counts[kmer] += 1
    for slot in range(scheme.slots):
        factor, slot_hash = hash_value(slot + hash_value(scheme.seed)) | 1, 0
        ranked = sorted(
            (item * factor % 2**32, position, kmer) for item, position, kmer in items
        )
        for _, kmer in sorted(entry[1:] for entry in ranked[: scheme.tuple_size]):
            slot_hash = hash_value(slot_hash ^ kmer)
        yield slot_hash % 2**32


def agreement(left, right, scheme=HIGH_PRECISION_SCHEME):
    return np.mean(scheme.signature(left.encode()) == scheme.signature(right.encode()))


@pytest.mark.parametrize("text", ["", "a", "abab" * 20, prose(1, words=600)])
@pytest.mark.parametrize("scheme", [OrderMinHash(), OrderMinHash(7, 3, 4, seed=5)])
def test_signature_matches_reference(text, scheme):
    expected = list(reference_signature(text.encode(), scheme))
    assert scheme.signature(text.encode()).view(np.uint32).tolist() == expected


def test_similarity_decreases_with_edit_count():
    text = prose(1, words=600)
    positions = random.Random(0).sample(range(len(text)), 300)
    variants = (
        "".join(
            "#" if i in positions[:n_edits] else char for i, char in enumerate(text)
        )
        for n_edits in (0, 10, 60, 300)
    )
    no_edits, few_edits, some_edits, many_edits = (
        agreement(text, variant) for variant in variants
    )
    assert (
        1
        == no_edits
        > few_edits
        > some_edits
        > many_edits
        > agreement(text, prose(2, words=600))
    )


def test_similarity_is_sensitive_to_order_and_repetition():
    text = prose(1, words=600)
    reordered = "\n".join(reversed(text.split("\n")))
    assert agreement(text, reordered, OrderMinHash(slots=512, tuple_size=1)) > 0.8
    assert agreement(text, reordered) < 0.15
    assert agreement(text, text * 3) < 0.25


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    signature = col("signature")
    df = with_signatures(odd_docs)
    rows = df.select(
        signature, as_hex(signature), signature_similarity(signature, signature), "kept"
    ).collect()
    for row, (_, text, *_) in zip(rows, EDGE_CASE_ROWS, strict=True):
        expected = OrderMinHash().signature((text or "").encode())
        assert row == (
            expected.tolist(),
            expected.astype(">i4").tobytes().hex(),
            1.0,
            "mine",
        )
    assert with_signatures(no_docs).isEmpty()
