"""BPE encoding and decoding match the tokenizers library, and merging matches a naive loop."""

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import Strip

from inboxframe.llm import bpe, merge_trees, tokenizing
from inboxframe.llm.merge_trees import GONE, Merges
from tests.llm.odd_corpus import EDGE_CASE_ROWS, prose, documents_from_texts
from tests.support import to_multiset, collect_column

MERGES = [
    (0, 0, 3),
    (1, 2, 4),
    (3, 0, 5),
    (0, 1, 6),
    (3, 3, 7),
    (4, 4, 8),
    (2, 6, 9),
    (7, 4, 10),
]
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0\u2003\u2028\u3000\u0301\u200d",
    *"aAéàßİΣ한😀٣½'.,.,!<|",
    *(
        "'s",
        "'LL",
        "the",
        "  ",
        "12",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


def naive_bpe_merge(word):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], MERGES[rank][2], *word[i + 2 :]]
    return word


def get_reference_results(path, texts):
    tokenizer = Tokenizer.from_file(path)
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (tuple(ids), len(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for ids in encoded
    ]


def get_actual_results(docs, path):
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    return [(tuple(row.token_ids), row.n_tokens, row.decoded_text) for row in rows]


@pytest.mark.parametrize("lockstep_leaves", [0, 256])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=8))
def test_merges_leftmost_lowest_rank_pair_first(lockstep_leaves, words):
    symbols = np.array([symbol for word in words for symbol in word], np.int32)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merge_trees, "MAX_LOCKSTEP_LEAVES", lockstep_leaves)
        Merges(MERGES).apply(symbols, np.array(list(map(len, words))))
    expected = [symbol for word in words for symbol in naive_bpe_merge(word)]
    assert symbols[symbols != GONE].tolist() == expected


def test_special_characters_and_long_words_match_reference(spark, tokenizer_file):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=length % 25)) for length in range(3000)]
    texts += ["a" * 30_000, "".join(rng.choices("ethaon", k=30_000))]
    expected = get_reference_results(tokenizer_file, texts)
    assert (
        get_actual_results(documents_from_texts(spark, *texts), tokenizer_file)
        == expected
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 40)
    cache_misses = []

    def encode_as_code_points(words):
        cache_misses.extend(words)
        return tokenizing.TokenIds.of_lists([list(map(ord, word)) for word in words])

    cache = tokenizing.WordCache(tokenizing.read_tokenizer(), encode_as_code_points)
    for text in map(prose, range(20)):
        assert cache.encode(pa.array([text])).ids.tolist() == list(map(ord, text))
    assert len(set(cache_misses)) < len(cache_misses) and cache_misses.count(".") == 1


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer_file):
    expected = get_reference_results(tokenizer_file, [row[1] for row in EDGE_CASE_ROWS])
    assert get_actual_results(odd_docs, tokenizer_file) == expected
    assert get_actual_results(no_docs, tokenizer_file) == []


def test_packed_ids_round_trip_with_byte_level_vocabulary(odd_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    decoded_df = bpe.decode(bpe.encode(odd_docs, path, packed=True), path)
    expected = [(doc_id, text or "", "mine") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert to_multiset(
        decoded_df.select("doc_id", "decoded_text", "kept")
    ) == to_multiset(expected)


def test_unknown_and_null_ids_are_skipped(spark):
    df = spark.sql(
        "FROM VALUES (array(0, -1, NULL, 99999, 1)), (NULL) AS t(token_ids) SELECT *"
    )
    assert collect_column(bpe.decode(df), "decoded_text") == ['! "', ""]


def test_text_is_not_split_when_tokenizer_needs_cross_word_context(
    spark, tokenizer_file, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    path = str(tmp_path / "stripping.json")
    tokenizer.normalizer = Strip()
    tokenizer.save(path)
    assert get_actual_results(
        documents_from_texts(spark, " a b  c "), path
    ) == get_reference_results(path, [" a b  c "])


def test_rejects_unsupported_tokenizer_option(no_docs, tokenizer_file, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    path = str(tmp_path / "random.json")
    tokenizer.model.dropout = 0.1
    tokenizer.save(path)
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(no_docs, path)
