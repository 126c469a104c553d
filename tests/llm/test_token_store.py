"""Token store round trips through raw files, single-key lookups and batch lookups."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from inboxframe.llm.perfect_hash import PerfectHash
from inboxframe.llm.token_files import MANIFEST_FILE, TokenReader
from inboxframe.llm.token_store import TokenStore
from inboxframe.session import settings
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    make_document,
    documents,
    documents_from_texts,
)
from tests.support import LARGE_DATA_CONFIG, to_multiset, collect_column


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    serialized = PerfectHash.of_keys(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers(keys)) == list(range(size))
    assert 8 * len(serialized) < 4 * size + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of_keys(np.ones((2, 2), np.uint64))


def test_edge_case_rows_round_trip(spark, odd_docs, tokenizer_file, tmp_path):
    store_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with settings(spark, LARGE_DATA_CONFIG):
        store = TokenStore.write(
            odd_docs, store_dir, 1, tokenizer_file, keys_per_part=2
        )
    rows = sorted(store.lookup(store.keys()).collect(), key=lambda row: row.start)
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in EDGE_CASE_ROWS], add_special_tokens=False
    )
    assert to_multiset([(row.doc_id, *row.token_ids) for row in rows]) == to_multiset(
        [(row[0], *encoding.ids, 1) for row, encoding in zip(EDGE_CASE_ROWS, encodings)]
    )
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))

    reader = TokenReader(store_dir)
    files = sorted(Path(store_dir).glob("*.ids"))
    shards = [np.fromfile(file, "<u2") for file in files]
    assert len(shards) > 1
    Path(store_dir, "shard-000000-of-a-failed-task.ids").touch()
    assert reader.shard_files() == [file.name for file in files]
    assert Path(store_dir, MANIFEST_FILE).stat().st_size < 50
    for row, stored in zip(
        rows, np.split(np.hstack(shards), [row.start for row in rows[1:]])
    ):
        assert (
            row.token_ids
            == stored.tolist()
            == reader.get(row.doc_id, row.occurrence).tolist()
        )


def test_fingerprint_check_rejects_unknown_keys(spark, tmp_path):
    store = TokenStore.write(
        documents_from_texts(spark, *["a"] * 300), str(tmp_path), end_id=70_000
    )
    keys = spark.range(-300, 900).selectExpr("id AS doc_id", "1 AS occurrence")
    assert sorted(collect_column(store.lookup(keys), "doc_id")) == list(range(300))
    reader = TokenReader(str(tmp_path))
    assert reader.get(7)[-1] == 70_000
    assert all(reader.get(*key) is None for key in [(300,), (None,), (7, 2)])


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    with settings(spark, LARGE_DATA_CONFIG):
        store = TokenStore.write(
            documents(spark, [make_document(1, "a")] * 90), str(tmp_path), 1
        )
    assert len(TokenReader(str(tmp_path)).shard_files()) > 1
    offsets = collect_column(store.lookup(store.keys()), "start", order_by="occurrence")
    assert offsets == list(range(0, 180, 2))


def test_empty_store_can_be_read_but_not_overwritten(no_docs, tmp_path):
    store = TokenStore.write(no_docs, str(tmp_path), 1)
    assert store.lookup(store.keys()).isEmpty()
    assert TokenReader(str(tmp_path)).get(1) is None
    with pytest.raises(FileExistsError):
        TokenStore.write(no_docs, str(tmp_path), 1)
