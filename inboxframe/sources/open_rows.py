"""Message log rows whose read state can still change, bucketed by phone number."""

import math
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from inboxframe.sources.buckets import SLOT, NumberBuckets, read_buckets, write_buckets
from inboxframe.sources.folders import Folder
from inboxframe.sources.source_files import FILE_PATH
from inboxframe.sources.table_set import TableSet, build_in_predicate

OPEN = "open_messages"
SETTLED = "settled_messages"
SOURCE_FILES = "source_files"
SAMPLED_FILES = 32
SAMPLED_ROWS_PER_BUCKET = 128
# Readers evaluate one predicate per exclusion, so the rows are rewritten above this limit.
MAX_EXCLUSIONS = 32

_LAYOUT = "open_buckets"
_BUCKETED = "bucketed_folder"


class OpenRows:
    """The open tier, stored as one bucketed folder plus unbucketed folders appended after it.

    A bulk update joins the bucketed rows in place, shuffles only the unbucketed rows, and rewrites
    the buckets. Hot keys are stored in the manifest. They are recomputed only when another key
    outgrows its bucket, which requires one full shuffle of the open rows.
    """

    def __init__(self, tables: TableSet):
        self._tables, self._spark = tables, tables.spark

    def of_numbers(self, phone_numbers: Sequence[str]) -> DataFrame:
        """Return the open rows for a few phone numbers, using bucket pruning."""
        df, bucketed_df = self._plain(), self._bucketed()
        if bucketed_df is not None:
            df = df.unionByName(
                bucketed_df.filter(self._buckets().may_hold(phone_numbers)).drop(SLOT)
            )
        return df.filter(col("phone_number").isin(phone_numbers))

    def joined(self, lookup_df: DataFrame) -> DataFrame:
        """Left join all open rows to ``lookup_df`` by phone number, with one task per bucket."""
        if _LAYOUT in self._tables.notes and not self._buckets().suits(
            self._tables.read(OPEN)
        ):
            self.forget_layout()
        layout = self._buckets()
        # A broadcast join would not shuffle unbucketed rows, so each task would write every bucket.
        lookup_df = layout.in_every_lane(lookup_df).hint("merge")
        joined_df = layout.placed(self._plain()).join(lookup_df, SLOT, "left")
        if (bucketed_df := self._bucketed()) is None:
            return joined_df
        return joined_df.unionByName(bucketed_df.join(lookup_df, SLOT, "left"))

    def settle(self, phone_numbers: Sequence[str], settled_df: DataFrame) -> None:
        """Replace all open rows for a few phone numbers with rows whose read state is final."""
        self._tables.append(SETTLED, settled_df)
        self._tables.exclude(OPEN, build_in_predicate("phone_number", phone_numbers))
        if any(
            len(part.conditions) > MAX_EXCLUSIONS for part in self._tables.parts[OPEN]
        ):
            self.replace(self._tables.read(OPEN), stays_open=lit(True))

    def replace(self, df: DataFrame, stays_open: Column) -> None:
        """Overwrite the open tier in one pass, settling rows where ``stays_open`` is false."""
        tables = self._tables
        schema = self._tables.schema(OPEN)
        if SLOT in df.columns:
            layout = self._buckets()
        else:
            # These rows need a shuffle anyway and may contain hot keys not yet in any table.
            self.forget_layout()
            layout = self._buckets(like=df)
            df = layout.placed(df).repartition(layout.count, SLOT)
        folder = tables.new_folder()
        output_folder = Folder(self._spark, tables.path(folder))
        flagged_df = df.select(*schema.names, SLOT, stays_open.alias("is_open"))
        write_buckets(
            flagged_df, output_folder.qualified(), SLOT, layout.count, "is_open"
        )
        tables.parts[OPEN], tables.notes[_BUCKETED] = [], f"{folder}/is_open=true"
        for name, partition in ((OPEN, "is_open=true"), (SETTLED, "is_open=false")):
            if output_folder.has(partition):
                tables.add(name, schema, f"{folder}/{partition}")

    def forget_layout(self) -> None:
        """Reset the layout so the next bulk update recomputes the bucket count and hot keys."""
        self._tables.notes.pop(_LAYOUT, None)
        self._tables.notes.pop(_BUCKETED, None)

    def _plain(self) -> DataFrame:
        bucketed_folder = self._tables.notes.get(_BUCKETED)
        parts = (
            part for part in self._tables.parts[OPEN] if part.folder != bucketed_folder
        )
        return self._tables.scan(OPEN, parts)

    def _bucketed(self) -> DataFrame | None:
        tables = self._tables
        for part in tables.parts[OPEN]:
            if part.folder == tables.notes.get(_BUCKETED):
                location = Folder(self._spark, tables.path(part.folder)).qualified()
                schema = tables.schema(OPEN).add(SLOT, "string")
                df = read_buckets(
                    self._spark, location, schema, SLOT, self._buckets().count
                )
                return df.filter(part.condition)
        return None

    def _buckets(self, like: DataFrame | None = None) -> NumberBuckets:
        metadata = self._tables.notes
        if _LAYOUT not in metadata:
            num_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            sample_df = self._sample(num_buckets) if like is None else like
            metadata[_LAYOUT] = asdict(NumberBuckets.fitted(sample_df, num_buckets))
        return NumberBuckets(**metadata[_LAYOUT])

    def _sample(self, num_buckets: int) -> DataFrame:
        """Return rows for hot key detection. The sample affects balance, never correctness.

        While open rows are still spread across the source files, counting them would require a
        full log scan, so the first rows from a subset of those files are used instead.
        """
        tables = self._tables
        open_df = self._tables.read(OPEN)
        if all(
            part.folder != tables.notes.get(SOURCE_FILES) for part in tables.parts[OPEN]
        ):
            return open_df
        files = tables.read(SOURCE_FILES).orderBy(xxhash64("path")).take(SAMPLED_FILES)
        rows_per_file = math.ceil(
            num_buckets * SAMPLED_ROWS_PER_BUCKET / max(len(files), 1)
        )
        source_df = tables.scan(OPEN, tables.parts[OPEN][:1])
        sample_dfs = [
            source_df.filter(build_in_predicate(FILE_PATH, [file.path])).limit(
                rows_per_file
            )
            for file in files
        ]
        return reduce(DataFrame.union, sample_dfs or [open_df])
