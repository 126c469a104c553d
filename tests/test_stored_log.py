"""Jobs that change the stored log can be stopped and run again, and write only what changed."""

import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from inboxframe.plans import updates
from inboxframe.plans.examples import MARK_READ_PHONE, NOW
from inboxframe.plans.inbox import inbox, unread
from inboxframe.session import settings
from inboxframe.sources import open_rows
from inboxframe.sources.log_tail import QUARANTINED_EVENTS
from inboxframe.sources.message_log import (
    LOG_FOLDER,
    REJECTED_READ_REQUESTS,
    MessageLog,
    read_messages,
)
from inboxframe.sources.source_files import ChangedFilesError
from inboxframe.sources.table_set import TableSet
from inboxframe.streaming.inbox import stream_inbox
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    at,
    to_multiset,
    collect_column,
    make_dataframe,
    message,
    count_scanned_rows,
    run_cases_concurrently,
    get_reference_sql,
    write_data_folder,
)

MESSAGES = [
    message("a", "incoming", "1", "unread", at("09:00")),
    message("b", "incoming", "1", "read", at("08:00"), at("08:30")),
    message("c", "incoming", "2", "other", at("07:00")),
]


@pytest.fixture(scope="module")
def run_twice(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("twice")

    def run(job):
        given = (
            {"phone": MARK_READ_PHONE, "now": NOW} if job is updates.mark_read else {}
        )
        job(spark, awkward_dir, f"{root}/{job.__name__}", **given)
        return job(spark, awkward_dir, f"{root}/{job.__name__}", **given).toArrow()

    return run_cases_concurrently(request, test_a_second_run_changes_nothing, run)


@pytest.mark.parametrize(
    "job",
    [
        updates.mark_read,
        updates.mark_read_many,
        updates.replay_read_requests,
        updates.record_outgoing,
    ],
)
def test_a_second_run_changes_nothing(run_twice, awkward_dir, job):
    assert_matches_sql(run_twice[job].result(), awkward_dir, get_reference_sql(job))


def test_the_periodic_batch_publishes_all_or_nothing_and_only_once(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_folder(
        tmp_path,
        messages=MESSAGES,
        contacts=[],
        read_requests=[("1", at("10:00"))],
        send_requests=[(1, "1", "reply", True, at("11:00"))],
        receipts=[(1, 202, "", "{}", at("11:00"))],
    )
    log = f"{data_dir}/{LOG_FOLDER}"
    updates.compact_log(spark, data_dir, log)

    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(TableSet, "commit", fail)
        updates.apply_requests_refresh_inbox(spark, data_dir, log)
    assert to_multiset(read_messages(spark, data_dir)) == to_multiset(MESSAGES)
    assert "inbox" not in TableSet(spark, log)

    marked = message(*MESSAGES[0][:5], at("10:00"))
    sent = message("unknown", "outgoing", "1", "reply", at("11:00"))
    for _ in range(2):
        published = updates.apply_requests_refresh_inbox(spark, data_dir, log)
        assert collect_column(published, "phone_number") == ["2"]
        assert to_multiset(read_messages(spark, data_dir)) == to_multiset(
            [marked, *MESSAGES[1:], sent]
        )


def test_marking_writes_only_the_changed_rows_and_other_jobs_see_them(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "with space", messages=MESSAGES, contacts=[]
    )
    updates.mark_read(spark, data_dir, f"{data_dir}/{LOG_FOLDER}", phone="1")
    written = [
        pq.read_table(file) for file in Path(data_dir, LOG_FOLDER).rglob("*.parquet")
    ]
    assert (
        sum(table.num_rows for table in written if "message" in table.column_names) == 1
    )
    assert collect_column(unread(spark, data_dir), "message") == ["other"]


def test_extra_and_partition_columns_are_kept(spark, tmp_path):
    tagged = make_dataframe(spark, "messages", MESSAGES).selectExpr(
        "*", "2 AS sim", "'east' AS shard"
    )
    tagged.write.partitionBy("shard").parquet(f"{tmp_path}/messages.parquet")
    data_dir = write_data_folder(
        tmp_path,
        read_requests=[("1", at("10:00")), (None, at("10:00"))],
        send_requests=[(1, "1", "reply", True, at("11:00"))],
        receipts=[(1, 202, "", '{"id": "d"}', at("11:00"))],
    )
    log = f"{data_dir}/{LOG_FOLDER}"
    updates.mark_read_many(spark, data_dir, log)
    stored = updates.record_outgoing(spark, data_dir, log)
    assert to_multiset(
        stored.select("message_id", "status", "sim", "shard")
    ) == to_multiset(
        [
            ("a", "read", 2, "east"),
            ("b", "read", 2, "east"),
            ("c", None, 2, "east"),
            ("d", None, None, None),
        ]
    )
    assert TableSet(spark, log).read(REJECTED_READ_REQUESTS).count() == 1


def test_ingesting_twice_adds_and_quarantines_once(spark, tmp_path):
    # Made-up payloads, the second of them cut off on purpose.
    payloads = ['{"messageId": "z", "phoneNumber": "3"}', '{"messageId": "y", "phoneNu']
    times = at("09:00"), at("09:01")
    events = [
        (number, "sms:received", *times, text) for number, text in enumerate(payloads)
    ]
    data_dir = write_data_folder(tmp_path, messages=MESSAGES, gateway_events=events * 2)
    log = f"{data_dir}/{LOG_FOLDER}"
    assert collect_column(
        updates.ingest_incoming(spark, data_dir, log), "message_id"
    ) == ["z"]
    assert updates.ingest_incoming(spark, data_dir, log).isEmpty()
    assert read_messages(spark, data_dir).count() == len(MESSAGES) + 1
    quarantined = TableSet(spark, log).read(QUARANTINED_EVENTS)
    assert collect_column(quarantined, "payload") == payloads[1:]


def test_compaction_bounds_files_and_lets_a_lookup_skip_most(
    spark, data_root, tmp_path
):
    compacted = updates.compact_log(
        spark, f"{data_root}/sf0.01", str(tmp_path), rows_per_file=500
    )
    files = [
        pq.read_table(Path.from_uri(uri))["phone_number"]
        for uri in compacted.inputFiles()
    ]
    assert max(map(len, files)) <= 500
    numbers = [file.drop_null().to_pylist() for file in files]
    in_range = [
        phones for phones in numbers if phones and min(phones) <= "10010" <= max(phones)
    ]
    assert 0 < len(in_range) < len(files) / 8


def test_late_files_reach_every_reader_once_and_raw_streams_are_refused(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path, messages=MESSAGES[:2], contacts=[])
    log = f"{data_dir}/{LOG_FOLDER}"
    updates.mark_read(spark, data_dir, log, phone="1")
    write_data_folder(tmp_path, messages=MESSAGES[2:])
    assert collect_column(inbox(spark, data_dir), "phone_number") == ["2"]
    with pytest.raises(ValueError, match="stream_live_inbox"):
        stream_inbox(spark, data_dir)
    updates.mark_read(spark, data_dir, log, phone="2")
    assert collect_column(read_messages(spark, data_dir), "status") == ["read"] * 3


def test_source_files_must_stay_as_they_are_until_the_log_is_compacted(spark, tmp_path):
    for name, job in (
        ("adopted", updates.mark_read_many),
        ("compacted", updates.compact_log),
    ):
        data_dir = write_data_folder(
            tmp_path / name, messages=MESSAGES, read_requests=[]
        )
        job(spark, data_dir, f"{data_dir}/{LOG_FOLDER}")
    (replaced,) = tmp_path.glob("adopted/messages.parquet/*")
    pq.write_table(pq.read_table(replaced)[1:], replaced)
    with pytest.raises(ChangedFilesError):
        read_messages(spark, f"{tmp_path}/adopted")
    (expired,) = tmp_path.glob("compacted/messages.parquet/*")
    expired.unlink()
    assert to_multiset(read_messages(spark, f"{tmp_path}/compacted")) == to_multiset(
        MESSAGES
    )


@pytest.mark.parametrize("conditions", [{}, LARGE_DATA_CONFIG], ids=["small", "large"])
def test_source_files_are_scanned_once(spark, tmp_path, capsys, conditions):
    nameless = message("d", "incoming", None, "no number", at("06:00"))
    data_dir = write_data_folder(tmp_path, messages=[*MESSAGES, nameless])
    with settings(spark, conditions):
        log = updates.mark_read(spark, data_dir, phone="1", now=at("10:00"))
        log.explain("formatted")
        marked = message("a", "incoming", "1", "unread", at("09:00"), at("10:00"))
        assert to_multiset(log) == to_multiset([marked, *MESSAGES[1:], nameless])
    assert capsys.readouterr().out.count("/messages.parquet") == 1


@pytest.mark.parametrize("first_job", [updates.mark_read_many, updates.compact_log])
def test_a_file_that_is_moved_in_with_an_old_date_counts_once(
    spark, tmp_path, first_job
):
    data_dir = write_data_folder(
        tmp_path / "a b", messages=MESSAGES[:1], read_requests=[]
    )
    log = f"{data_dir}/{LOG_FOLDER}"
    table = Path(data_dir, "messages.parquet")
    first_job(spark, data_dir, log)
    before = set(table.iterdir())
    write_data_folder(data_dir, messages=MESSAGES[1:])
    os.utime(*(set(table.iterdir()) - before), (0, 1_000_000))
    for _ in range(2):
        assert to_multiset(read_messages(spark, data_dir)) == to_multiset(MESSAGES)
        assert to_multiset(updates.mark_read_many(spark, data_dir, log)) == to_multiset(
            MESSAGES
        )


def test_open_rows_are_bucketed_evenly_and_later_joined_without_a_shuffle(
    spark, tmp_path, capsys
):
    numbers = [*map(str, range(3000)), *["busy"] * 3000, *[None] * 3000]
    log = [
        message("m", "incoming", number, "", datetime.fromordinal(700_000 + place))
        for place, number in enumerate(numbers)
    ]
    requests = [(str(number), at("10:00")) for number in range(40)]
    data_dir = write_data_folder(tmp_path, messages=log, read_requests=requests[:20])
    location = f"{data_dir}/{LOG_FOLDER}"
    with settings(spark, LARGE_DATA_CONFIG):
        updates.compact_log(spark, data_dir, location)
        updates.mark_read_many(spark, data_dir, location)
        sizes = [
            pq.read_metadata(file).num_rows
            for file in tmp_path.rglob("*=true/*.parquet")
        ]
        assert len(sizes) == 8
        assert max(sizes) < 2 * len(log) / 8
        table = MessageLog.open(spark, data_dir, location).open_table
        table.joined(make_dataframe(spark, "contacts", [("busy", "Bo")])).explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
        assert count_scanned_rows(table.of_numbers(["77"])) <= max(sizes)
        assert table.of_numbers(["busy", "77"]).count() == 3001
        requests.append(("busy", at("10:00")))
        write_data_folder(tmp_path, messages=log[30:31], read_requests=requests[20:])
        marked = updates.mark_read_many(spark, data_dir, location)
    stamps = dict(requests)
    assert to_multiset(marked) == to_multiset(
        [message(*row[:5], stamps.get(row[2])) for row in [*log, log[30]]]
    )


def test_busy_numbers_are_found_in_the_heads_of_the_source_files(
    spark, data_root, tmp_path
):
    updates.mark_read_many(spark, f"{data_root}/sf0.01", str(tmp_path))
    sizes = Counter()
    for file in tmp_path.rglob("is_open=*/*.parquet"):
        numbers = pq.read_table(file)["phone_number"].to_pylist()
        sizes[file.name.rpartition("_")[2]] += len(numbers)
    assert max(sizes.values()) < 2 * sizes.total() / 8


@pytest.mark.parametrize("arrival", ["appended", "past the sample", "not stored yet"])
def test_a_flood_that_the_layout_did_not_expect_is_spread_too(spark, tmp_path, arrival):
    calm = [
        message("m", "incoming", str(number), "", at("09:00")) for number in range(2000)
    ]
    days = map(datetime.fromordinal, range(700_000, 702_000))
    flood = [message("m", "incoming", "busy", "", day) for day in days]
    first = [*calm, *flood] if arrival == "past the sample" else calm
    requests = [(str(number), at("10:00")) for number in range(40)]
    data_dir = write_data_folder(tmp_path, messages=first, read_requests=requests[:20])
    location = f"{data_dir}/{LOG_FOLDER}"
    with settings(spark, LARGE_DATA_CONFIG):
        updates.mark_read_many(spark, data_dir, location)
        if arrival == "not stored yet":
            log = MessageLog.open(spark, data_dir, location)
            rows = log.open_rows().unionByName(make_dataframe(spark, "messages", flood))
            log.open_table.replace(rows, stays_open=lit(True))
            log.commit()
            stamps = dict(requests[:20])
        else:
            later, stamps = flood if arrival == "appended" else [], dict(requests)
            write_data_folder(tmp_path, messages=later, read_requests=requests[20:])
            updates.mark_read_many(spark, data_dir, location)
    (part,) = TableSet(spark, location).parts[open_rows.OPEN]
    files = Path(location, part.folder).glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 2 * 4000 / 8
    expected = [message(*row[:5], stamps.get(row[2])) for row in [*calm, *flood]]
    assert to_multiset(read_messages(spark, data_dir)) == to_multiset(expected)


def test_many_single_marks_keep_the_manifest_short(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(open_rows, "MAX_EXCLUSIONS", 2)
    rows = [
        message("m", "incoming", str(number), "", at("09:00")) for number in range(6)
    ]
    data_dir = write_data_folder(tmp_path, messages=rows)
    log = str(tmp_path / "log")
    for number in range(5):
        marked = updates.mark_read(
            spark, data_dir, log, phone=str(number), now=at("10:00")
        )
    assert to_multiset(marked) == to_multiset(
        [*(message(*row[:5], at("10:00")) for row in rows[:5]), rows[5]]
    )
    assert all(
        len(part.conditions) <= 2 for part in TableSet(spark, log).parts[open_rows.OPEN]
    )
