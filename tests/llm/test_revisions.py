"""Each document is compared with its edited version and with the next document."""

import pytest
from pyspark.sql.functions import concat, left, lit

from inboxframe.llm.order_minhash import OrderMinHash
from inboxframe.llm.revisions import compare_with_next
from inboxframe.session import settings
from tests.llm import brute_force
from tests.llm.odd_corpus import EDGE_CASE_ROWS, prose, documents_from_texts
from tests.llm.test_order_minhash import agreement
from tests.support import LARGE_DATA_CONFIG, to_multiset


def extended(text, following):
    return concat(text, left(following, lit(40)))


def test_similarities_match_pairwise_reference(spark):
    texts = [prose(seed // 2, words=30) for seed in range(60)]
    with settings(spark, LARGE_DATA_CONFIG):
        rows = sorted(
            compare_with_next(documents_from_texts(spark, *texts), extended).collect()
        )
    for row, text, following in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        edited_text = text + following[:40]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            brute_force.sha256(edited_text),
        )
        assert row.near_edited == pytest.approx(
            agreement(text, edited_text, OrderMinHash())
        )
        assert row.near_next == pytest.approx(
            agreement(text, following, OrderMinHash())
        )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    result = compare_with_next(odd_docs, lambda text, _: text)
    expected = [(doc_id, len(text or ""), 1.0) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert to_multiset(
        result.select("doc_id", "n_chars", "near_edited")
    ) == to_multiset(expected)
    assert compare_with_next(no_docs, extended).isEmpty()
