"""Contact data erasure across all tables. All names, numbers and payloads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from inboxframe.plans import updates
from inboxframe.plans.erasure import PUBLISHED_DIR, erase_contact
from inboxframe.schemas import SCHEMAS
from inboxframe.sources.folders import Folder
from tests.support import at, to_multiset, message, write_data_folder

NOON = at("12:00")
ERASED_ROWS = {
    "messages": [message("a", "incoming", "(202) 555-0199", "secret", NOON)] * 2,
    "contacts": [
        ("2025550199", "Ada"),
        ("+12025550199", "secret"),
        (None, "Ada"),
        (" ", "Ada"),
    ],
    "send_requests": [(1, "1 202 555 0199", "secret", True, NOON)],
    "receipts": [
        (1, 202, "secret", "{}", NOON),
        (3, 500, "secret", '<a title="77001">', NOON),
    ],
    "read_requests": [("+177001", NOON)],
    "thread_requests": [("77001", 5)],
    "tool_calls": [(1, NOON, "secret", '{"phone": "+12025550199", "mess')],
    "call_receipts": [(1, 202, "secret", None, NOON)],
    "gateway_events": [(1, "secret", NOON, NOON, '{"a"77001"b"}')],
    "sender_labels": [("77001", "secret")],
}
RETAINED_ROWS = {
    "messages": [
        message("b", "incoming", phone, "2025550199", NOON) for phone in ("", None, "7")
    ],
    "contacts": [("5", "ada"), ("6", None)],
    "receipts": [(2, 202, "", '77001"x"77001', NOON)],
    "call_receipts": [(3, 202, "", None, NOON)],
}
REQUEST = {"names": ["Ada"], "phones": ["+177001"]}


@pytest.fixture
def data_dir(tmp_path):
    return write_data_folder(
        write_data_folder(tmp_path / "in", **ERASED_ROWS), **RETAINED_ROWS
    )


def test_erasure_removes_rows_from_all_tables_and_is_idempotent(
    spark, data_dir, tmp_path
):
    updates.mark_read(
        spark, data_dir, f"{data_dir}/message_log", phone="(202) 555-0199"
    )
    report = erase_contact(spark, data_dir, f"{tmp_path}/out", **REQUEST)
    expected_counts = [
        (name, len(ERASED_ROWS[name]), len(RETAINED_ROWS.get(name, [])))
        for name in SCHEMAS
    ]
    assert to_multiset(report) == to_multiset(expected_counts)
    for name in SCHEMAS:
        stored = pq.read_table(
            tmp_path / "out" / PUBLISHED_DIR / f"{name}.parquet"
        ).to_pylist()
        assert to_multiset([row.values() for row in stored]) == to_multiset(
            RETAINED_ROWS.get(name, [])
        )
    rerun_report = erase_contact(spark, f"{tmp_path}/out/{PUBLISHED_DIR}", **REQUEST)
    assert to_multiset(rerun_report) == to_multiset(
        [(name, 0, retained) for name, _, retained in expected_counts]
    )


def test_failed_run_publishes_nothing_and_can_be_retried(
    spark, data_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("made-up outage")

    output_dir = f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Folder, "rename", fail)
        erase_contact(spark, data_dir, output_dir, **REQUEST)
    assert not Path(output_dir, PUBLISHED_DIR).exists()
    first, second = (
        to_multiset(erase_contact(spark, data_dir, output_dir, **REQUEST))
        for _ in range(2)
    )
    assert first == second and first["messages", 2, 3]
    with pytest.raises(ValueError, match="another request"):
        erase_contact(spark, data_dir, output_dir, names=["Bo"])


@pytest.mark.parametrize("given", [{}, {"names": "Ada"}])
def test_request_requires_list_of_names_or_phones(spark, data_dir, given):
    with pytest.raises(ValueError, match="list"):
        erase_contact(spark, data_dir, **given)
