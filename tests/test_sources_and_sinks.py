"""Tests for job input validation and the data written to output directories."""

import json
import uuid
from itertools import groupby, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from inboxframe.plans import calls, inbox, sends, threads
from inboxframe.schemas import SchemaError
from inboxframe.sources.table_set import TableSet
from inboxframe.sources.tables import read_table
from inboxframe.streaming.sends import stream_outbox
from tests.support import at, to_multiset, make_dataframe, message, write_data_folder


def test_missing_and_mistyped_columns_are_rejected_before_writing(spark, tmp_path):
    invalid_df = (
        make_dataframe(spark, "messages", [])
        .drop("status")
        .withColumn("read_at", lit("yesterday"))
    )
    invalid_df.write.parquet(f"{tmp_path}/messages.parquet")
    expected_error = "read_at is string, not timestamp_ntz; status is missing"
    with pytest.raises(SchemaError, match=expected_error):
        inbox.inbox(
            spark, write_data_folder(tmp_path, contacts=[]), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_outbox_enqueues_each_approved_request_once(spark, tmp_path):
    first_batch = [(1, "1", "hi", True, at("09:00")), (2, "1", "no", None, at("09:00"))]
    second_batch = [
        *first_batch,
        (3, "1", "hi", True, at("10:00")),
        (4, None, "hi", True, at("10:00")),
    ]
    for requests in (first_batch, second_batch):
        data_dir = write_data_folder(tmp_path, send_requests=requests)
        sends.write_outbox(spark, data_dir, f"{tmp_path}/out")
    files = tmp_path.glob("out/outbox/*.json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert sorted(json.loads(line)["request_id"] for line in lines) == [1, 3]
    rejected_df = TableSet(spark, f"{tmp_path}/out").read(sends.REFUSED_REQUESTS)
    assert to_multiset(rejected_df.select("request_id", "reason")) == to_multiset(
        [(2, "blocked"), (4, "invalid")]
    )


def test_outbox_does_not_requeue_after_failure_or_drain(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path, send_requests=[(1, "1", "hi", True, at("09:00"))]
    )
    original_commit = TableSet.commit

    def fail_after_enqueue(table_set):
        if (tmp_path / "out/outbox").exists():
            raise OSError("made-up outage")
        original_commit(table_set)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(TableSet, "commit", fail_after_enqueue)
        sends.write_outbox(spark, data_dir, f"{tmp_path}/out")
    assert sends.write_outbox(spark, data_dir, f"{tmp_path}/out").count() == 1
    for delivered_file in tmp_path.glob("out/outbox/*.json"):
        delivered_file.unlink()
    assert sends.write_outbox(spark, data_dir, f"{tmp_path}/out").isEmpty()


def test_batch_and_stream_cannot_share_an_outbox(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, send_requests=[(1, "1", "hi", True, at("09:00"))]
    )
    for first_job, second_job in permutations([sends.write_outbox, stream_outbox]):
        first_job(spark, data_dir, f"{tmp_path}/{first_job.__name__}")
        with pytest.raises(ValueError, match="belongs to"):
            second_job(spark, data_dir, f"{tmp_path}/{first_job.__name__}")


def test_every_call_is_routed_to_exactly_one_table(spark, awkward_dir, tmp_path):
    routed_rows = calls.route_tool_calls(spark, awkward_dir, str(tmp_path)).collect()
    expected = [
        (row.call_id, row.tool if row.verdict == "ok" else "quarantined")
        for row in routed_rows
    ]
    tables = {
        path.stem.removesuffix("_calls"): pq.read_table(path)
        for path in tmp_path.iterdir()
    }
    actual = [
        (call_id, name)
        for name in tables
        for call_id in tables[name]["call_id"].to_pylist()
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert tables["get_thread"].column_names == [
        "call_id",
        "called_at",
        "phone",
        "max_messages",
    ]
    assert {"verdict", "arguments"} < set(tables["quarantined"].column_names)


def test_rejected_thread_requests_are_quarantined_with_reason(spark, tmp_path):
    requests = [(None, -1), ("1", -1), ("1", 0)]
    data_dir = write_data_folder(tmp_path, messages=[], thread_requests=requests)
    threads.threads(spark, data_dir, f"{tmp_path}/out")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_thread_requests.parquet")
    assert to_multiset(rejected_df) == to_multiset(
        [(None, -1, "no_phone"), ("1", -1, "negative_limit")]
    )


def test_transcripts_are_stored_in_order(spark, awkward_dir, tmp_path):
    threads.export_transcripts(spark, awkward_dir, str(tmp_path))
    files = list(tmp_path.rglob("part-*.parquet"))
    files.sort(key=lambda file: int(file.parent.name.removeprefix("volume=")))
    lines = [line for file in files for line in pq.ParquetFile(file).read().to_pylist()]
    assert len(files) > 1
    lines.sort(key=lambda line: line["phone_number"])
    for _, transcript in groupby(lines, key=lambda line: line["phone_number"]):
        line_numbers = [line["line_no"] for line in transcript]
        assert line_numbers == list(range(1, len(line_numbers) + 1))
