"""A log-structured suffix array index that finds previously seen passages in each new batch.

Each batch gets its own suffix array, which is merge-scanned against the existing levels and then
becomes a level. Two levels with the same batch count are compacted into one, as in a binary
counter. After ``n`` batches there are about ``log n`` levels, and each entry has been rewritten at
most about ``log n`` times.

A level is a Parquet table with one row per shard, bucketed by shard. Only a new batch is
shuffled. Scans and merges use bucketed joins between levels.
"""

import json
import math
import uuid
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
)

from inboxframe.distributed.checkpoints import materialize
from inboxframe.llm.corpus import deterministic_uniform
from inboxframe.llm.suffix_arrays import SuffixArrays
from inboxframe.llm.suffix_shards import DEALT_TYPE, ROW_TYPE, SPAN_TYPE, Sharding
from inboxframe.llm.workers import prepare_workers
from inboxframe.session import settings
from inboxframe.sources.folders import Folder

TEXT_BYTES_PER_SHARD = 1 << 22
SHARDS_PER_BUCKET = 16
MAX_CROWDED_ANCHORS = 1 << 16
# An anchor is skewed if it fills ``CROWDED_SHARE`` of a shard. The sample is sized so that an
# anchor at this threshold has about ``CROWDED_SAMPLES`` sampled entries.
CROWDED_SHARE = 0.25
CROWDED_SAMPLES = 64

# A batch's shuffle files are as large as its level and are not read after the level is written.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Level:
    """A level's subfolder name within the index and the number of batches it contains."""

    name: str
    batches: int


@dataclass(frozen=True)
class _State:
    sharding: Sharding
    buckets: int
    levels: tuple[Level, ...] = ()
    last_id: int | None = None
    version: int = 0

    @classmethod
    def from_json(cls, text: str) -> "_State":
        state = json.loads(text)
        arrays, n_shards, *skew_fields = state["sharding"].values()
        sharding = Sharding(SuffixArrays(**arrays), n_shards, *map(tuple, skew_fields))
        levels = tuple(Level(**level) for level in state["levels"])
        return cls(**state | {"sharding": sharding, "levels": levels})


class SuffixIndex:
    """A single-writer index stored in a folder. An interrupted run leaves its last commit intact.

    Documents have a ``text``, a non-null ``doc_id``, and a numeric ``variant`` that distinguishes
    rows with the same id.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        manifest = self._folder.last_name("manifest-*.json")
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no suffix index")
        self._state = _State.from_json(self._folder.read_text(manifest))
        self._written_here: set[Level] = set()

    @classmethod
    def create(
        cls,
        sample_docs: DataFrame,
        folder: str,
        capacity_bytes: int | None = None,
        arrays: SuffixArrays = SuffixArrays(),
        shard_bytes: int = TEXT_BYTES_PER_SHARD,
    ) -> "SuffixIndex":
        """Create an empty index sized for ``capacity_bytes`` of text similar to ``sample_docs``.

        The capacity defaults to the size of the sample. Both affect only partitioning, not results.
        """
        spark = sample_docs.sparkSession
        prepare_workers(spark)
        sample_bytes = sample_docs.agg(F.sum(octet_length("text"))).first()[0] or 1
        n_shards = math.ceil((capacity_bytes or sample_bytes) / shard_bytes)
        n_buckets = min(
            n_shards,
            max(
                int(spark.conf.get("spark.sql.shuffle.partitions")),
                n_shards // SHARDS_PER_BUCKET,
            ),
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        sharding = Sharding(arrays, n_shards)
        if n_shards > 1:
            sharding = _spread_skewed_anchors(sample_docs, sample_bytes, sharding)
        _publish_manifest(Folder(spark, folder), _State(sharding, n_buckets))
        return cls(spark, folder)

    @property
    def levels(self) -> tuple[Level, ...]:
        """The levels, oldest and largest first."""
        return self._state.levels

    def add(self, batch: DataFrame) -> DataFrame:
        """Index a batch and return its spans that also occur in a document with a smaller id.

        Spans have ``doc_id``, ``variant``, ``start`` and ``end``, and may overlap. Pending
        compactions run first, which defers their cost until a batch benefits from them. Raises
        ``ValueError`` unless all ids are larger than those already indexed.
        """
        prepare_workers(self._spark)
        sharding = self._state.sharding
        first_id, last_id = batch.agg(F.min("doc_id"), F.max("doc_id")).first()
        if first_id is None:
            return self._spark.createDataFrame([], SPAN_TYPE)
        if self._state.last_id is not None and first_id <= self._state.last_id:
            raise ValueError(
                f"The ids of a new batch must be above {self._state.last_id}"
            )
        while (
            len(self.levels) > 1 and self.levels[-1].batches == self.levels[-2].batches
        ):
            self._merge_newest()
        arrays = (
            _dealt(batch.select("doc_id", "variant", "text"), sharding)
            .repartition(self._state.buckets, "shard")
            .groupBy("shard")
            .applyInArrow(lambda shard_rows: sharding.sort(shard_rows), ROW_TYPE)
        )
        with settings(self._spark, _FREE_SHUFFLE_FILES):
            level = self._write(arrays, batches=1)
        shards = self._side_by_side(self._read(level), self.levels, "left")
        spans = materialize(
            shards.mapInArrow(partial(sharding.scan, first_id), SPAN_TYPE), "spans"
        )
        self._commit(levels=(*self.levels, level), last_id=last_id)
        return spans

    def _merge_newest(self) -> None:
        """Compact the two newest levels. Only input levels written by this run are deleted."""
        *others, older, newer = self.levels
        shards = self._side_by_side(self._read(newer).drop("repeats"), [older], "full")
        merged = shards.mapInArrow(self._state.sharding.merge, ROW_TYPE)
        self._commit(
            levels=(*others, self._write(merged, older.batches + newer.batches))
        )
        for level in self._written_here & {older, newer}:
            Folder(self._spark, self._location(level)).remove()

    def _side_by_side(
        self, shards: DataFrame, levels: list[Level], how: str
    ) -> DataFrame:
        for level in levels:
            level_entries = (
                self._read(level).drop("repeats").toDF("shard", f"entries_{level.name}")
            )
            shards = shards.join(level_entries.hint("merge"), "shard", how)
        return shards

    def _write(self, arrays: DataFrame, batches: int) -> Level:
        """Write a level via a short-lived catalog table, as Spark only buckets catalog tables."""
        level = Level(f"level_{batches}_{uuid.uuid4().hex}", batches)
        writer = arrays.write.bucketBy(self._state.buckets, "shard")
        writer.saveAsTable(
            level.name, "parquet", path=self._location(level), compression="none"
        )
        self._spark.sql(f"DROP TABLE {level.name}")
        self._written_here.add(level)
        return level

    def _read(self, level: Level) -> DataFrame:
        self._spark.sql(
            f"CREATE TABLE {level.name} ({ROW_TYPE}) USING parquet "
            f"CLUSTERED BY (shard) INTO {self._state.buckets} BUCKETS LOCATION :folder",
            {"folder": self._location(level)},
        )
        shards = self._spark.table(level.name).select("*")
        self._spark.sql(f"DROP TABLE {level.name}")
        return shards

    def _location(self, level: Level) -> str:
        return f"{self._folder.qualified()}/{level.name}"

    def _commit(self, **changes) -> None:
        state = replace(self._state, version=self._state.version + 1, **changes)
        _publish_manifest(self._folder, state)
        self._state = state


def _dealt(docs: DataFrame, sharding: Sharding) -> DataFrame:
    """Partition the documents' suffixes into compressed blocks, each belonging to one shard.

    With millions of shards, a task rarely has two suffixes for the same shard. Suffixes are
    therefore first partitioned by shard range, so downstream tasks have many per shard. Spark
    splits any range that is too large for one task.
    """
    max_stride, *finer_strides = sharding.strides()
    blocks = docs.mapInArrow(partial(sharding.deal, stride=max_stride), DEALT_TYPE)
    for stride in finer_strides:
        by_range = blocks.hint("rebalance", "shard").sortWithinPartitions(
            "key_bytes", "shard"
        )
        blocks = by_range.mapInArrow(
            partial(sharding.deal_finer, stride=stride), DEALT_TYPE
        )
    return blocks


def _publish_manifest(folder: Folder, state: _State) -> None:
    folder.publish_text(f"manifest-{state.version:010}.json", json.dumps(asdict(state)))


def _spread_skewed_anchors(
    docs: DataFrame, text_bytes: int, sharding: Sharding
) -> Sharding:
    """Return a sharding that spreads anchors too frequent for one shard, detected by sampling."""
    entries_per_shard = 2 * text_bytes / (sharding.arrays.reach + 2) / sharding.shards
    skew_threshold = CROWDED_SHARE * entries_per_shard
    sample_rate = min(CROWDED_SAMPLES / skew_threshold, 1.0)
    skewed_anchors = (
        docs.filter(deterministic_uniform(0, "doc_id") < sample_rate)
        .select("doc_id", "variant", "text")
        .mapInArrow(sharding.count_anchors, "anchor long, entries long")
        .groupBy("anchor")
        .agg(F.sum("entries").alias("entries"))
        .filter(col("entries") >= skew_threshold * sample_rate)
    )
    top_anchors = skewed_anchors.orderBy(desc("entries"), "anchor").take(
        MAX_CROWDED_ANCHORS
    )
    sharding = replace(sharding, crowded=tuple(row.anchor for row in top_anchors))
    if len(top_anchors) < MAX_CROWDED_ANCHORS:
        return sharding
    shard = pmod("anchor", sharding.shards)
    bit = call_function("shiftleft", lit(1).cast("long"), (shard % 64).cast("int"))
    overflow_anchors = skewed_anchors.filter(col("entries") <= top_anchors[-1].entries)
    bitmap_words = dict(
        overflow_anchors.groupBy(floor(shard / 64)).agg(bit_or(bit)).collect()
    )
    split_bitmap = tuple(
        bitmap_words.get(i, 0) for i in range(math.ceil(sharding.shards / 64))
    )
    return replace(sharding, split=split_bitmap)
