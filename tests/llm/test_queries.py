"""Query reports contain the expected digests and counts of each operator's output."""

import hashlib
import os
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from inboxframe.llm import queries
from tests.llm import brute_force
from tests.llm.odd_corpus import make_document, write_documents
from tests.support import to_multiset, run_cases_concurrently

# Synthetic 57-byte text with a fake email address. The corpus has two copies, then a null text.
TEXT = "Écrivez à ada@example.org, ou appelez-nous avant midi !"


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_reports():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = tokenizer.encode(TEXT, add_special_tokens=False).ids
    empty_hash = sha256("")
    n_stored = len(ids) + 1
    fingerprint = f"{brute_force.simhash(TEXT):016x}"
    return {
        "bpe_round_trip": [
            (len(ids), sha256(packed(ids)), sha256(tokenizer.decode(ids)))
        ]
        * 2
        + [(0, empty_hash, empty_hash)],
        "source_mix": [(8, 16, 16.0, 8, 1)] * 2 + [(0, 16, 16.0, 0, 1)],
        "personal_data": [(1, 0, 0, 0, sha256("email:10:25"), "email:10:25", 0, 0)] * 2
        + [(0, 0, 0, 0, empty_hash, "", 0, 0)],
        "repeated_passages": [
            (57, 0, 0, sha256(TEXT)),
            (57, 57, 1, empty_hash),
            (0, 0, 0, empty_hash),
        ],
        "line_quality": [(8, 48, 0, 0, 0, True, False, 0, 0.0)] * 2
        + [(0, 0, 0, 0, 0, True, False, 0, 0.0)],
        "simhash_groups": [(fingerprint, 0)] * 2 + [("0" * 16, 2)],
        "stored_tokens": [
            (i * n_stored, n_stored, zlib.crc32(packed([*ids, 1]))) for i in (0, 1)
        ]
        + [(2 * n_stored, 1, zlib.crc32(packed([1])))],
    }


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    rows = [make_document(*row) for row in enumerate([TEXT, TEXT, None])]
    data_dir = write_documents(tmp_path_factory.mktemp("corpus"), rows)

    def run_query(name):
        return to_multiset(getattr(queries, name)(spark, data_dir))

    return run_cases_concurrently(request, test_report, run_query)


@pytest.mark.parametrize("name", expected_reports())
def test_report(reports, name):
    expected = [(doc_id, *row) for doc_id, row in enumerate(expected_reports()[name])]
    assert reports[name].result() == to_multiset(expected)
