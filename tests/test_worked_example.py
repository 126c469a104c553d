"""Tests against a small synthetic message log with hand-computed expected results."""

from pathlib import Path

import pytest

from inboxframe.operators import inbox, read_state, reports, threads
from inboxframe.plans.inbox import render_inbox, render_unread
from inboxframe.session import settings
from tests.support import (
    LARGE_DATA_CONFIG,
    at,
    to_multiset,
    collect_column,
    make_dataframe,
    message,
    write_data_folder,
)

ADA, STRANGER, ANSWERED, DEE, ADA_AT_WORK = (
    f"+1202555010{digit}" for digit in range(1, 6)
)
MESSAGES = [
    message("m01", "incoming", ADA, "hi", at("09:00")),
    message("m02", "outgoing", ADA, "hello", at("09:05")),
    message("m03", "incoming", ADA, "tie", at("09:05")),
    message("m04", "incoming", ADA, "new one", at("09:10")),
    message("m05", "incoming", ADA, "", at("09:40")),
    message("m06", "incoming", ADA, "seen", at("09:50"), at("09:55")),
    message("m07", "incoming", STRANGER, None, at("09:20")),
    message("m08", "incoming", STRANGER, "no time", None),
    message("m09", "incoming", ANSWERED, "question", at("08:00")),
    message("m10", "outgoing", ANSWERED, "answer", at("08:30"), at("08:31")),
    message("m11", "outgoing", DEE, "ping", at("07:00")),
    message("m12", "incoming", "55501", "code", at("09:30")),
    message("m13", "outgoing", "+155501", "STOP", at("09:35")),
    message("m14", "incoming", ADA_AT_WORK, "other phone", at("09:15")),
    message("m15", "outgoing", ADA_AT_WORK, "lost", None),
    message("m16", "incoming", ADA, "undated", None),
]
CONTACTS = [
    (ADA, "Ada"),
    (ANSWERED, None),
    (DEE, "Dee"),
    (ADA_AT_WORK, "Ada"),
    ("55501", "Bank"),
]

INBOX_REPORT = """\
# Active Conversations

- **Ada**: 2 new | last: 2024-01-01 09:40
- **Bank**: 1 new | last: 2024-01-01 09:30
- **+12025550102**: 2 new | last: 2024-01-01 09:20
- **Ada**: 1 new | last: 2024-01-01 09:15
- **+12025550103**: 0 new | last: 2024-01-01 08:00
"""

UNREAD_REPORT = """\
# Unread Messages

**+12025550102**
  [?] no time

**Ada**
  [01-01 09:40] (no content)

**Bank**
  [01-01 09:30] code

**+12025550102**
  [01-01 09:20] (no content)

**Ada**
  [01-01 09:15] other phone
  [01-01 09:10] new one
"""

THREAD_REPORT = """\
# Thread with Ada

← [01-01 09:40] * (no content)
← [01-01 09:50] seen
← [?] * undated

* = unread"""


@pytest.fixture
def messages(spark):
    return make_dataframe(spark, "messages", MESSAGES)


@pytest.fixture
def contacts(spark):
    return make_dataframe(spark, "contacts", CONTACTS)


@pytest.mark.parametrize(
    ("job", "rows", "report"),
    [
        (render_inbox, MESSAGES, INBOX_REPORT),
        (render_inbox, [], "No unread conversations.\n"),
        (render_unread, MESSAGES, UNREAD_REPORT),
        (render_unread, [], "No unread messages.\n"),
    ],
    ids=["inbox", "empty inbox", "unread", "nothing unread"],
)
def test_writes_expected_report(spark, tmp_path, job, rows, report):
    job(
        spark,
        write_data_folder(tmp_path, messages=rows, contacts=CONTACTS),
        str(tmp_path / "out"),
    )
    files = sorted(Path(tmp_path, "out").glob("*/part-*"))
    assert "".join(file.read_text(encoding="utf-8") for file in files) == report


def test_thread_reports(spark, messages, contacts):
    limits = [(ADA, 1), (ADA, 3), (DEE, 0), ("7", None), ("8", -1)]
    requests_df = make_dataframe(spark, "thread_requests", limits)
    assert dict(reports.render_threads(messages, contacts, requests_df).collect()) == {
        ADA: THREAD_REPORT,
        DEE: "No messages with Dee",
        "7": "No messages with 7",
    }


def test_duplicate_contact_key_duplicates_entry_without_changing_counts(
    spark, messages
):
    inbox_df = inbox.inbox(
        messages, make_dataframe(spark, "contacts", [*CONTACTS, (ADA, "")])
    )
    assert to_multiset(inbox_df.filter(inbox_df.phone_number == ADA)) == to_multiset(
        [(ADA, "Ada", at("09:40"), 5, 2), (ADA, "", at("09:40"), 5, 2)]
    )


def test_numbers_with_same_contact_name_share_sender_run(messages, contacts):
    assert collect_column(
        inbox.compute_sender_runs(messages, contacts), "run_id", "position"
    ) == [1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("limit", [0, 2, 4, 5, 2000])
def test_large_log_pruning_preserves_feed_results(spark, messages, contacts, limit):
    full_feed = ["no time", "", "code", None, "other phone", "new one"]
    with settings(spark, LARGE_DATA_CONFIG):
        feed_df = inbox.unread(messages, contacts, limit)
        assert (
            collect_column(feed_df, "message", order_by="position") == full_feed[:limit]
        )


def test_feed_renders_null_and_empty_senders(spark):
    phones = [None, "1", None, "2"]
    timestamps = [at(time_str) for time_str in ("09:00", "08:00", "07:00", "06:00")]
    rows = [
        message("m", "incoming", phone, "x", timestamp)
        for phone, timestamp in zip(phones, timestamps)
    ]
    feed_df = inbox.unread(
        make_dataframe(spark, "messages", rows),
        make_dataframe(spark, "contacts", [("1", "")]),
    )
    assert reports.render_unread(feed_df).first().report.splitlines()[2:] == [
        "  [01-01 09:00] x",
        "****",
        "  [01-01 08:00] x",
        "**null**",
        "  [01-01 07:00] x",
        "**2**",
        "  [01-01 06:00] x",
    ]


@pytest.mark.parametrize(
    ("limit", "kept"), [(0, 0), (3.0, 3), (50, 7), (10_000_000_000, 7)]
)
def test_thread_returns_latest_messages_in_chronological_order(messages, limit, kept):
    full_thread = ["hi", "hello", "tie", "new one", "", "seen", "undated"]
    assert (
        collect_column(threads.thread(messages, ADA, limit), "message")
        == full_thread[len(full_thread) - kept :]
    )


@pytest.mark.parametrize(
    "limit", [-1, 2.5, float("nan"), float("inf"), True, "3", None]
)
def test_invalid_limits_are_rejected(messages, contacts, limit):
    with pytest.raises(ValueError, match="limit"):
        threads.thread(messages, ADA, limit)
    with pytest.raises(ValueError, match="limit"):
        inbox.unread(messages, contacts, limit)


@pytest.mark.parametrize(
    ("phone", "changed"),
    [
        ("+155501", {"m12"}),
        (ADA, {"m01", "m02", "m03", "m04", "m05", "m16"}),
        ("7", set()),
    ],
)
def test_mark_read_updates_only_unread_rows_and_is_idempotent(messages, phone, changed):
    expected = [
        message(*row[:5], at("12:00")) if row[0] in changed else row for row in MESSAGES
    ]
    marked_df = read_state.mark_read(messages, phone, at("12:00"))
    assert to_multiset(marked_df) == to_multiset(expected)
    assert to_multiset(
        read_state.mark_read(marked_df, phone, at("13:00"))
    ) == to_multiset(expected)


def test_search_treats_regex_metacharacters_as_literals(spark):
    texts = ("A.B (é)\\E", "axb (é)\\E", "a.b (É)\\E")
    rows = [message("m", "incoming", "1", text, None) for text in texts]
    matched_df = threads.search_messages(
        make_dataframe(spark, "messages", rows), "a.b (é)\\e"
    )
    assert collect_column(matched_df, "message") == ["A.B (é)\\E"]
