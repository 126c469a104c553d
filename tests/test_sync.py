"""Syncing updates a stored log to match a snapshot and reports the changes."""

from collections import Counter

import pytest

from inboxframe.plans import log_changes, updates
from inboxframe.plans.examples import NOW
from inboxframe.session import settings
from inboxframe.sources.message_log import LOG_FOLDER, read_messages
from inboxframe.sources.open_rows import OPEN, SETTLED
from inboxframe.sources.table_set import TableSet
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, at, to_multiset, message, write_data_folder

ROWS = generate_edge_case_tables()["messages"]


def compute_expected_changes(before, after):
    before, after = Counter(before), Counter(after)
    before_keys, after_keys = (
        {(*row[:5], row[7]) for row in rows} for rows in (before, after)
    )

    def get_change_type(key):
        return (
            "insert"
            if key not in before_keys
            else "update" if key in after_keys else "delete"
        )

    return [
        (*row, get_change_type((*row[:5], row[7])), before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]


def test_sync_reports_changes_and_matches_snapshot(spark, tmp_path):
    null_shifted_rows = [(None, "x", *[None] * 6), ("x", *[None] * 7)]
    duplicate_rows = [message("m", "incoming", "1", "", at("09:00"))] * (
        log_changes.MAX_REPEATED + 1
    )
    updated_rows = [(*row[:5], NOW, "read", row[7]) for row in ROWS[:20]]
    snapshots = [
        [*ROWS[:200], null_shifted_rows[0]],
        [*updated_rows, *ROWS[10:150], *ROWS[180:], null_shifted_rows[1]],
        [*updated_rows, *ROWS, *ROWS[:30], *null_shifted_rows, *duplicate_rows],
        [],
    ]
    target_dir = write_data_folder(tmp_path / "copy", messages=snapshots[0])
    updates.archive_log(
        spark, target_dir, f"{target_dir}/{LOG_FOLDER}", cut=NOW, thread_length=3
    )
    for run_index, (before, after) in enumerate(zip(snapshots, snapshots[1:])):
        snapshot_dir = write_data_folder(tmp_path / str(run_index), messages=after)
        with settings(spark, {} if run_index else LARGE_DATA_CONFIG):
            changes_df = updates.sync_log(spark, target_dir, snapshot_dir)
        assert to_multiset(changes_df) == to_multiset(
            compute_expected_changes(before, after)
        )
        assert to_multiset(read_messages(spark, target_dir)) == to_multiset(after)


@pytest.mark.parametrize("losing", [[], [OPEN], [SETTLED], [SETTLED, OPEN]])
def test_only_tiers_with_deleted_rows_scan_snapshot(
    spark, tmp_path, monkeypatch, losing
):
    def make_rows(message_id, read_at):
        # Synthetic messages: a duplicate pair, one with a null timestamp and one that is mostly null.
        duplicate_rows = [
            message(message_id, "incoming", "1", "", at("09:00"), read_at)
        ] * 2
        null_timestamp_row = message(message_id, "incoming", "1", "hi", None, read_at)
        return [
            *duplicate_rows,
            null_timestamp_row,
            message(None, None, None, None, None, read_at),
        ]

    def spy_append(tables, name, df):
        if any(snapshot_dir in file for file in df.inputFiles()):
            tiers_scanning_snapshot.append(name)
        return original_append(tables, name, df)

    read_at_by_tier = {SETTLED: NOW, OPEN: None}
    tiers_scanning_snapshot = []
    original_append = TableSet.append
    unchanged_rows = [*make_rows("kept", NOW), *make_rows("kept", None)]
    before = [
        *unchanged_rows,
        *(row for tier in losing for row in make_rows("lost", read_at_by_tier[tier])),
    ]
    after = [*unchanged_rows, *make_rows("new", NOW), *make_rows("new", None)]
    target_dir = write_data_folder(tmp_path / "copy", messages=before)
    snapshot_dir = write_data_folder(tmp_path / "new", messages=after)
    monkeypatch.setattr(TableSet, "append", spy_append)
    assert to_multiset(
        updates.sync_log(spark, target_dir, snapshot_dir)
    ) == to_multiset(compute_expected_changes(before, after))
    stored_tables = TableSet(spark, f"{target_dir}/{LOG_FOLDER}")
    for tier, read_at in read_at_by_tier.items():
        assert to_multiset(stored_tables.read(tier)) == to_multiset(
            [*make_rows("kept", read_at), *make_rows("new", read_at)]
        )
    assert tiers_scanning_snapshot == losing


def test_sync_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("made-up outage")

    target_dir = write_data_folder(tmp_path / "copy", messages=ROWS[:50])
    snapshot_dir = write_data_folder(tmp_path / "new", messages=ROWS[20:])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(TableSet, "commit", fail_commit)
        updates.sync_log(spark, target_dir, snapshot_dir)
    assert to_multiset(read_messages(spark, target_dir)) == to_multiset(ROWS[:50])
    changes = to_multiset(updates.sync_log(spark, target_dir, snapshot_dir))
    assert updates.sync_log(spark, target_dir, snapshot_dir).isEmpty()
    assert to_multiset(read_messages(spark, target_dir)) == to_multiset(ROWS[20:])
    stored_changes_df = TableSet(spark, f"{target_dir}/{LOG_FOLDER}").read(
        updates.SYNC_CHANGES
    )
    assert to_multiset(stored_changes_df.drop("sync_run")) == changes
