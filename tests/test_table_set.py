"""Tests for TableSet, which commits changes to multiple tables atomically."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, md5

from inboxframe.sources.table_set import TableSet, build_in_predicate
from tests.support import to_multiset, make_dataframe, count_scanned_rows


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def reopen_tables(tables):
    return TableSet(tables.spark, tables.location)


def test_append_and_exclude_match_in_memory_reference(spark, tables):
    rng = random.Random(3)
    phones = ["1", "2", "it's", "\\${x}é", "", None]
    expected = [(rng.choice(phones), f"first {i}") for i in range(3000)]
    tables.append("names", make_dataframe(spark, "contacts", expected).coalesce(1))
    for step in range(8):
        new_rows = [(rng.choice(phones), f"change {step}") for _ in range(step % 3)]
        excluded_phones = [phones[step % 5]] * (step != 5)
        tables.exclude("names", build_in_predicate("phone_number", excluded_phones))
        tables.append("names", make_dataframe(spark, "contacts", new_rows).coalesce(1))
        tables.commit()
        expected = [row for row in expected if row[0] not in excluded_phones] + new_rows
        assert to_multiset(reopen_tables(tables).read("names")) == to_multiset(expected)
    assert all(Path(folder).is_dir() for folder in tables.folders_in_use())


def test_append_missing_inserts_only_new_keys(spark, tables):
    for rows in ([("1", "a"), (None, "a")], [("1", "b"), ("2", "b"), (None, "b")]):
        appended_df = tables.append_missing(
            "names", make_dataframe(spark, "contacts", rows), ["phone_number"]
        )
    assert to_multiset(appended_df) == to_multiset([("2", "b")])
    assert to_multiset(tables.read("names")) == to_multiset(
        [("1", "a"), (None, "a"), ("2", "b")]
    )


def test_point_lookup_on_sorted_table_skips_most_rows(spark, tables):
    keys_df = spark.range(200_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    matched_df = tables.overwrite("keys", keys_df, ["key"]).filter(
        col("key") == md5(lit("5"))
    )
    assert count_scanned_rows(matched_df) <= 1000
    assert matched_df.count() == 1


def test_changes_become_visible_atomically_on_commit(spark, tables):
    tables.append("a", spark.range(1))
    tables.commit()
    snapshot_df = reopen_tables(tables).read("a")
    tables.overwrite("a", spark.range(2))
    tables.append("b", spark.range(3))
    assert reopen_tables(tables).read("a").count() == 1
    assert "b" not in reopen_tables(tables)
    tables.commit()
    assert [reopen_tables(tables).read(name).count() for name in "ab"] == [2, 3]
    assert snapshot_df.count() == 1


def test_conflicting_concurrent_commit_is_rejected(tables):
    concurrent_writer = reopen_tables(tables)
    tables.commit()
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()


def test_latest_version_is_found_after_old_manifests_expire(tables):
    for version in range(1, 13):
        tables.notes["last"] = version
        tables.commit()
        assert reopen_tables(tables).notes == {"last": version}
    min(Path(tables.location, "manifests").glob("*.json")).unlink()
    assert reopen_tables(tables).version == 12
