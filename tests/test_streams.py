"""Streaming jobs produce the same tables regardless of input order, batching and restarts."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from inboxframe.operators import inbox
from inboxframe.plans import updates
from inboxframe.schemas import SchemaError
from inboxframe.session import settings
from inboxframe.sources.message_log import MessageLog
from inboxframe.sources.table_set import TableSet
from inboxframe.sources.tables import read_table
from inboxframe.streaming.conversations import read_feed, read_inbox
from inboxframe.streaming.inbox import (
    stream_inbox,
    stream_inbox_with_reads,
    stream_threads,
    stream_unread,
)
from inboxframe.streaming.live_table import LiveTable
from inboxframe.streaming.log_writer import live_views
from inboxframe.streaming.monitoring import (
    stream_hourly_traffic,
    stream_overdue_messages,
)
from inboxframe.streaming.runner import StreamOptions
from inboxframe.streaming.sends import stream_record_outgoing, stream_send_timeouts
from inboxframe.streaming.state import MAX_COLLECTED_SETTING
from inboxframe.streaming.updates import (
    stream_ingest_incoming,
    stream_live_inbox,
    stream_mark_read,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    collect_column,
    make_dataframe,
    message,
    query_duckdb,
    get_reference_sql,
    write_data_folder,
)

STREAMED_TABLES = {
    "stream_inbox": ["messages"],
    "stream_inbox_with_reads": ["messages", "read_requests"],
    "stream_unread": ["messages"],
    "stream_threads": ["messages"],
    "stream_outbox": ["send_requests"],
    "stream_record_outgoing": ["receipts"],
    "stream_record_outgoing follow_requests": ["send_requests", "receipts"],
    "stream_delivery_status": ["gateway_events"],
    "stream_send_timeouts": ["send_requests", "receipts"],
    "stream_hourly_traffic": ["messages"],
    "stream_overdue_messages": ["messages"],
    "stream_mark_read": ["read_requests"],
}
LIVE_INPUTS = ["gateway_events", "send_requests", "receipts", "read_requests"]


def write_incremental_batches(folder, tables, streamed_tables, num_batches):
    """Write the static tables, then write the streamed ones in batches, yielding the folder after each."""
    write_data_folder(
        folder, **{name: tables[name] for name in tables if name not in streamed_tables}
    )
    for batch_index in range(num_batches):
        yield write_data_folder(
            folder,
            **{
                name: tables[name][batch_index::num_batches] for name in streamed_tables
            },
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the input folder and runs or resumes a job on it."""

    def run(job, **tables):
        return job(
            spark, write_data_folder(tmp_path / "in", **tables), str(tmp_path / "out")
        )

    return run


def test_incoming_messages_are_ingested_exactly_once(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    for data_dir in write_incremental_batches(
        tmp_path / "in", generate_edge_case_tables(), ["gateway_events"], 2
    ):
        appended_df = stream_ingest_incoming(spark, data_dir, log_dir)
    expected = query_duckdb(data_dir, get_reference_sql(stream_ingest_incoming))
    key_columns = ["message_id", "phone_number"]
    assert to_multiset(appended_df.select(key_columns)) == to_multiset(
        expected.select(*key_columns).fetchall()
    )
    original_df = read_table(spark, data_dir, "messages")
    assert to_multiset(MessageLog.open(spark, data_dir, log_dir).read()) == to_multiset(
        original_df
    ) + to_multiset(appended_df)


def test_live_inbox_and_feed_match_log_after_each_run(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    streamed_tables = LIVE_INPUTS
    for run_index, data_dir in enumerate(
        write_incremental_batches(
            tmp_path / "in", generate_edge_case_tables(), streamed_tables, 3
        )
    ):
        if run_index == 2:
            updates.mark_read(
                spark, data_dir, log_dir, phone="+15550000005", now=at("12:00")
            )
        inbox_df = stream_live_inbox(spark, data_dir, log_dir)
        log = MessageLog.open(spark, data_dir, log_dir)
        messages_df = log.read().checkpoint()
        contacts_df = read_table(spark, data_dir, "contacts")
        assert to_multiset(inbox_df) == to_multiset(
            inbox.inbox(messages_df, contacts_df)
        )
        feed_df = read_feed(live_views(spark, log_dir), contacts_df)
        assert to_multiset(feed_df) == to_multiset(
            inbox.unread(messages_df, contacts_df)
        )


def simulate_crash_before_commit(sink_dir, batch_id, also_output):
    """Delete a batch's checkpoint commit and, if `also_output` is set, its sink metadata entry."""
    commit_dirs = [
        sink_dir.with_name(f"{sink_dir.name}_progress") / "commits",
        sink_dir / "_spark_metadata",
    ]
    for commit_dir in commit_dirs[: 1 + also_output]:
        for filename in (str(batch_id), f".{batch_id}.crc"):
            (commit_dir / filename).unlink()


@pytest.mark.parametrize("also_output", [False, True])
def test_uncommitted_batch_is_applied_exactly_once_on_restart(
    spark, tmp_path, also_output
):
    batches = write_incremental_batches(
        tmp_path / "in", generate_edge_case_tables(), ["messages"], 4
    )
    run_stream = partial(
        stream_hourly_traffic,
        spark,
        output=str(tmp_path / "out"),
        pace=StreamOptions(1),
    )
    run_stream(next(batches))
    run_stream(next(batches))
    simulate_crash_before_commit(tmp_path / "out/changes", 1, also_output)
    *_, data_dir = batches
    result = run_stream(data_dir, pace=StreamOptions(compact=True)).toArrow()
    assert_matches_sql(result, data_dir, get_reference_sql(stream_hourly_traffic))


def received(event_id, message_id):
    """Build a synthetic `sms:received` gateway event."""
    payload = json.dumps(
        {"messageId": message_id, "phoneNumber": "1", "message": message_id}
    )
    return event_id, "sms:received", at("09:00"), at("09:00"), payload


def test_batch_job_between_crash_and_restart_creates_no_duplicates(
    spark, deliver, tmp_path
):
    deliver(stream_ingest_incoming, messages=[], gateway_events=[received(1, "a")])
    deliver(stream_ingest_incoming, gateway_events=[received(2, "b")])
    simulate_crash_before_commit(
        tmp_path / "out/streams/ingest_incoming", 1, also_output=True
    )
    appended_df = deliver(updates.ingest_incoming, gateway_events=[received(3, "c")])
    assert sorted(collect_column(appended_df, "message_id")) == ["b", "c"]
    deliver(stream_ingest_incoming)
    deliver(stream_ingest_incoming, gateway_events=[received(4, "c"), received(5, "d")])
    log_df = MessageLog(TableSet(spark, str(tmp_path / "out"))).read()
    assert sorted(collect_column(log_df, "message_id")) == ["a", "b", "c", "d"]


@pytest.mark.parametrize(
    ("job", "streams", "opened"),
    [(stream_inbox, 1, LiveTable), (stream_live_inbox, 2, live_views)],
)
def test_running_stream_processes_new_files(spark, tmp_path, job, streams, opened):
    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition():
            assert not future.done() or future.result() is None
            assert time.monotonic() < deadline
            time.sleep(0.5)

    def all_queries_have_progress():
        queries = spark.streams.active
        return len(queries) == streams and all(query.lastProgress for query in queries)

    def get_unread_counts():
        return collect_column(
            read_inbox(opened(spark, output_dir), contacts_df), "unread_count"
        )

    tables = dict.fromkeys([*LIVE_INPUTS, "messages", "contacts"], [])
    data_dir = write_data_folder(tmp_path / "in", **tables)
    output_dir = str(tmp_path / "out")
    contacts_df = make_dataframe(spark, "contacts", [])
    row = message("a", "incoming", "1", "a", at("09:00"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, spark, data_dir, output_dir, StreamOptions(every="1 second")
        )
        try:
            wait_until(all_queries_have_progress)
            write_data_folder(
                tmp_path / "new", messages=[row], gateway_events=[received(1, "a")]
            )
            for file in tmp_path.glob("new/*/*"):
                os.link(file, tmp_path / "in" / file.parent.name / file.name)
            wait_until(lambda: get_unread_counts() == [1])
        finally:
            for query in spark.streams.active:
                query.stop()


def read_state_store(spark, sink_dir):
    """Return the key-value pairs in a stream's state store as strings."""
    state_df = spark.read.format("statestore").load(f"{sink_dir}_progress")
    return [str((row.key, row.value)) for row in state_df.collect()]


def test_batch_writes_only_changed_conversations(deliver, tmp_path):
    rows = [
        message("a", "incoming", str(number), "", at("09:00")) for number in range(2000)
    ]
    deliver(stream_inbox, messages=rows, contacts=[])
    existing_files = set(tmp_path.glob("out/changes/*/*/*.parquet"))
    assert (
        sum(collect_column(deliver(stream_inbox, messages=rows[::3]), "unread_count"))
        == 2667
    )
    new_files = set(tmp_path.glob("out/changes/*/*/*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 667


def test_conversations_in_same_state_shard_update_independently(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr("inboxframe.streaming.state.STATE_SHARDS", 8, raising=False)
    rows = [
        message("a", "incoming", f"{number:03}", "", at("09:00"))
        for number in range(300)
    ]
    deliver(stream_inbox, messages=rows, contacts=[])
    deliver(stream_inbox, messages=rows[::3])
    inbox_df = deliver(stream_inbox, messages=rows[::3] + rows[1::3])
    assert (
        collect_column(inbox_df, "unread_count", order_by="phone_number")
        == [3, 2, 1] * 100
    )
    output_files = tmp_path.glob("out/changes/*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in output_files) == 600
    assert len(read_state_store(spark, tmp_path / "out/changes")) == 8


def test_sharded_state_deduplicates_against_all_keys_of_large_log(
    spark, deliver, tmp_path
):
    def count_state_rows(operator_id):
        reader = spark.read.format("statestore").option("operatorId", operator_id)
        return reader.load(checkpoint_dir).count()

    log_rows = [
        message(f"m{n}", "incoming", "1", "", at("08:00"), at("08:30"))
        for n in range(20_000)
    ]
    events = [received(n, f"m{n}") for n in range(20_005)]
    initial_tables = dict.fromkeys([*LIVE_INPUTS, "contacts"], []) | {
        "gateway_events": events[-9:-2]
    }
    assert collect_column(
        deliver(stream_live_inbox, messages=log_rows, **initial_tables), "unread_count"
    ) == [3]
    assert collect_column(
        deliver(stream_live_inbox, gateway_events=events), "unread_count"
    ) == [5]
    checkpoint_dir = f"{tmp_path}/out/streams/live_inbox_progress"
    operator_ids = collect_column(
        spark.read.format("state-metadata").load(checkpoint_dir), "operatorId"
    )
    assert sum(map(count_state_rows, operator_ids)) < len(log_rows) / 2


def test_deduplication_matches_keys_exactly_and_keeps_first_event(deliver):
    def make_event(event_id, message_id, phone, text, timestamp):
        """Build a synthetic `sms:received` gateway event with the given fields."""
        payload = json.dumps(
            {"messageId": message_id, "phoneNumber": phone, "message": text}
        )
        return event_id, "sms:received", timestamp, at("09:00"), payload

    existing_keys = [("a", "bc"), ("", "x"), ("\xff\n", "\xfe\0")]
    new_keys = [("ab", "c"), ("x", ""), ("", ""), ("\xff", "\n\xfe\0"), ("A", "bc")]
    values = [
        ("1", datetime.min),
        ("2", datetime.max),
        (None, None),
        ("", None),
        ('"\0', None),
    ]
    log_rows = [
        message(message_id, "incoming", phone, "", None)
        for message_id, phone in existing_keys
    ]
    first_events = [
        make_event(2**60 + 2 * n, *key, *values[n]) for n, key in enumerate(new_keys)
    ]
    duplicate_events = [
        make_event(2**60 + 2 * n + 1, *key, "again", None)
        for n, key in enumerate(new_keys + existing_keys)
    ]
    expected = [
        message(key[0], "incoming", key[1], *value)
        for key, value in zip(new_keys, values)
    ]
    appended_df = deliver(
        stream_ingest_incoming,
        messages=log_rows,
        gateway_events=duplicate_events + first_events,
    )
    assert to_multiset(
        [row.values() for row in appended_df.toArrow().to_pylist()]
    ) == to_multiset(expected)
    assert deliver(
        stream_ingest_incoming, gateway_events=duplicate_events
    ).count() == len(new_keys)


def test_replayed_batch_skips_already_logged_messages_and_sends(
    spark, deliver, tmp_path
):
    deliver(
        stream_live_inbox, **dict.fromkeys([*LIVE_INPUTS, "messages", "contacts"], [])
    )
    deliver(
        stream_live_inbox,
        gateway_events=[received(1, "a")],
        send_requests=[(1, "1", "!", True, at("10:00"))],
        receipts=[(1, 202, "", '{"id": "b"}', at("10:00"))],
    )
    simulate_crash_before_commit(
        tmp_path / "out/streams/live_inbox", 1, also_output=True
    )
    deliver(updates.ingest_incoming)
    deliver(updates.record_outgoing)
    deliver(stream_live_inbox, gateway_events=[received(2, "c")])
    log_df = MessageLog(TableSet(spark, str(tmp_path / "out"))).read()
    assert sorted(collect_column(log_df, "message_id")) == ["a", "b", "c"]


def test_hot_key_keeps_state_bounded_and_counts_exact(spark, deliver, tmp_path):
    timestamps = [at("00:00") + timedelta(seconds=second) for second in range(30_000)]
    hot_key_rows = [
        message("a", "incoming", "1", "", timestamp) for timestamp in timestamps
    ]
    deliver(stream_inbox, messages=hot_key_rows[::2], contacts=[])
    reply = message("b", "outgoing", "1", "", timestamps[999], read_at=timestamps[999])
    inbox_df = deliver(stream_inbox, messages=[*hot_key_rows[1::2], reply])
    assert to_multiset(inbox_df) == to_multiset(
        [("1", "1", timestamps[-1], 30_000, 29_000)]
    )
    (state,) = read_state_store(spark, tmp_path / "out/changes")
    assert state.count(",") < 4200


@pytest.mark.parametrize("follow_requests", [False, True])
def test_state_retains_no_text_for_completed_sends(
    spark, deliver, tmp_path, follow_requests
):
    job = partial(
        stream_record_outgoing, pace=StreamOptions(9), follow_requests=follow_requests
    )
    requests = [(n, "1", f"text {n}", n != 3, at("09:00")) for n in (1, 2, 3, 4)]
    receipts = [(n, 500 if n == 2 else 202, "", "{}", at("09:01")) for n in (1, 2, 3)]
    deliver(job, send_requests=requests, receipts=[])
    deliver(job, receipts=receipts)
    recorded_df = deliver(job, send_requests=requests, receipts=receipts * 2)
    assert collect_column(recorded_df, "message") == ["text 1"]
    state_text = " ".join(read_state_store(spark, tmp_path / "out/sent_messages"))
    assert [n for n in (1, 2, 3, 4) if f"text {n}" in state_text] == [
        4
    ] * follow_requests


def test_compaction_drops_overflow_for_read_messages(spark, deliver, tmp_path):
    def count_overflow_timestamps():
        overflow_df = LiveTable(spark, str(tmp_path / "out")).overflow()
        return sum(map(len, collect_column(overflow_df, "overflow")))

    rows = [
        message("m", "incoming", phone, "", at(f"09:{minute:02}"))
        for phone in "12"
        for minute in range(31)
    ]
    with settings(spark, {MAX_COLLECTED_SETTING: "3"}):
        deliver(stream_inbox_with_reads, messages=rows, read_requests=[])
        expected = to_multiset(
            deliver(stream_inbox_with_reads, read_requests=[("1", at("09:19"))])
        )
        assert count_overflow_timestamps() == 60
        compacted_df = deliver(
            partial(stream_inbox_with_reads, pace=StreamOptions(compact=True))
        )
    assert count_overflow_timestamps() == 40
    assert to_multiset(compacted_df) == expected
    assert collect_column(compacted_df, "unread_count", order_by="phone_number") == [
        11,
        31,
    ]


def test_min_max_and_null_timestamps_round_trip_through_state(deliver):
    timestamps = [datetime.min, datetime.max, None]
    rows = [message("a", "incoming", "1", "", timestamp) for timestamp in timestamps]
    assert (
        collect_column(
            deliver(stream_threads, messages=rows), "received_at", "position"
        )
        == timestamps
    )


def test_file_with_old_modification_time_is_processed(deliver, tmp_path):
    row = message("a", "incoming", "1", "", at("09:00"))
    deliver(stream_inbox, messages=[row], contacts=[])
    (source_file,) = tmp_path.glob("in/messages.parquet/*")
    source_file.with_name("old.parquet").write_bytes(source_file.read_bytes())
    os.utime(source_file.with_name("old.parquet"), (0, 1_000_000))
    assert collect_column(deliver(stream_inbox), "unread_count") == [2]


def test_late_reply_reduces_truly_new_count(deliver):
    incoming_rows = [
        message("a", "incoming", "1", "?", at(time_str))
        for time_str in ("09:00", "11:00")
    ]
    assert collect_column(
        deliver(stream_inbox, messages=incoming_rows, contacts=[]), "truly_new_count"
    ) == [2]
    reply = message("b", "outgoing", "1", "!", at("10:00"), read_at=at("10:01"))
    assert collect_column(
        deliver(stream_inbox, messages=[reply]), "truly_new_count"
    ) == [1]


def test_feed_refills_with_older_messages_after_reply(deliver):
    older_row = message("a", "incoming", "1", "older", at("08:00"))
    newer_rows = [message("b", "incoming", "2", "flood", at("09:00"))] * 30
    feed_df = deliver(stream_unread, messages=[older_row, *newer_rows], contacts=[])
    assert collect_column(feed_df, "message") == ["flood"] * 30
    reply = message("c", "outgoing", "2", "stop", at("09:00"))
    assert collect_column(deliver(stream_unread, messages=[reply]), "message") == [
        "older"
    ]


def test_feed_refills_by_event_time_not_arrival_order(deliver):
    job = partial(stream_unread, limit=1)
    deliver(
        job,
        messages=[message("a", "incoming", "1", "middle", at("08:00"))],
        contacts=[],
    )
    newest_row = message("b", "incoming", "2", "newest", at("09:00"))
    assert collect_column(deliver(job, messages=[newest_row]), "message") == ["newest"]
    reply = message("c", "outgoing", "2", "", at("09:00"))
    oldest_row = message("d", "incoming", "3", "oldest", at("07:00"))
    assert collect_column(deliver(job, messages=[reply, oldest_row]), "message") == [
        "middle"
    ]


def test_mark_read_uses_earliest_request_when_out_of_order(deliver):
    log_rows = [
        message("a", "incoming", "1", "unread", at("08:00")),
        message("b", "incoming", "1", "read from the start", None, at("12:00")),
    ]
    deliver(stream_mark_read, messages=log_rows, read_requests=[("1", at("12:00"))])
    marked_df = deliver(stream_mark_read, read_requests=[("1", at("09:00"))])
    assert collect_column(marked_df, "read_at", order_by="message_id") == [
        at("09:00"),
        at("12:00"),
    ]


def test_duplicate_read_request_leaves_later_message_unread(deliver):
    request = ("1", at("10:00"))
    deliver(stream_mark_read, messages=[], read_requests=[request])
    later_row = message("a", "incoming", "1", "later", at("11:00"))
    assert to_multiset(
        deliver(stream_mark_read, messages=[later_row], read_requests=[request])
    ) == to_multiset([later_row])


@pytest.mark.parametrize("first", ["receipts", "send_requests"])
def test_send_is_recorded_whether_request_or_receipt_arrives_first(
    spark, deliver, tmp_path, first
):
    incoming_row = message("a", "incoming", "1", "?", at("09:00"))
    pending_tables = {
        "send_requests": [(1, "1", "!", True, at("10:00"))],
        "receipts": [(1, 202, "", '{"id": "b"}', at("10:00"))],
    }
    initial_tables = dict.fromkeys([*LIVE_INPUTS, "contacts"], []) | {
        first: pending_tables.pop(first)
    }
    inbox_df = deliver(stream_live_inbox, messages=[incoming_row], **initial_tables)
    assert collect_column(inbox_df, "truly_new_count") == [1]
    assert collect_column(
        deliver(stream_live_inbox, **pending_tables), "truly_new_count"
    ) == [0]
    log = MessageLog(TableSet(spark, str(tmp_path / "out")))
    assert to_multiset(log.read()) == to_multiset(
        [incoming_row, message("b", "outgoing", "1", "!", at("10:00"))]
    )
    assert read_feed(
        live_views(spark, log.tables.location), make_dataframe(spark, "contacts", [])
    ).isEmpty()


def test_overdue_alert_fires_on_event_time_and_is_retracted_by_late_reply(deliver):
    received_at = at("09:00")
    due_at = at("09:00") + timedelta(days=1)
    rows = [
        message("a", "incoming", "1", "?", received_at),
        message("b", "outgoing", "2", "", due_at),
    ]
    assert deliver(stream_overdue_messages, messages=rows).isEmpty()
    later_row = message("c", "outgoing", "2", "", due_at + timedelta(microseconds=1))
    assert to_multiset(
        deliver(stream_overdue_messages, messages=[later_row])
    ) == to_multiset([("1", received_at, due_at, 1)])
    reply_at_deadline = message("d", "outgoing", "1", "", due_at)
    assert deliver(stream_overdue_messages, messages=[reply_at_deadline]).isEmpty()


def test_late_arriving_receipt_within_deadline_retracts_timeout(deliver):
    request = (1, "1", "hi", True, at("09:00"))
    alerts_df = deliver(stream_send_timeouts, send_requests=[request], receipts=[])
    assert collect_column(alerts_df, "request_id") == [1]
    assert deliver(
        stream_send_timeouts, receipts=[(1, 500, "", "", at("09:00:30"))]
    ).isEmpty()


def test_empty_stream_publishes_empty_table(deliver):
    assert deliver(stream_inbox, messages=[], contacts=[]).isEmpty()


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "messages.parquet").mkdir()
    assert stream_inbox(spark, write_data_folder(tmp_path, contacts=[])).isEmpty()


def test_resume_rejects_different_job_or_limit(deliver):
    deliver(stream_threads, messages=[], contacts=[])
    for incompatible_job in (stream_inbox, partial(stream_threads, limit=60)):
        with pytest.raises(ValueError, match="another folder"):
            deliver(incompatible_job)


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    make_dataframe(spark, "messages", []).drop("read_at").write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    with pytest.raises(SchemaError, match="read_at is missing"):
        stream_hourly_traffic(spark, str(tmp_path))
