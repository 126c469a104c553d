"""Store a tokenized corpus as raw token ID files, with a minimal perfect hash index for key lookups.

Executors read and write the files directly, in the format defined by ``token_files``. Each task
attempt writes to a unique file name, so retried or speculative tasks cannot corrupt each other's
output.
"""

import math
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.ordered import build_ordered_groups, running_count
from inboxframe.llm.perfect_hash import PerfectHash
from inboxframe.llm.token_files import (
    FILE_DTYPE,
    INDEX,
    KEY_SALTS,
    MANIFEST_FILE,
    SHARD,
    SLOT_DTYPE,
    Manifest,
    TokenFiles,
    TokenReader,
    file_stem,
)
from inboxframe.llm.tokenizing import TokenIds, WordCache, ids_type, read_tokenizer
from inboxframe.llm.workers import (
    SLICE_BYTES,
    split_ranges_by_size,
    prepare_workers,
    find_runs,
    slices,
)
from inboxframe.sources.folders import Folder
from inboxframe.sources.tables import table_location, write_table

# These tasks only tokenize, so they can afford a word cache of about 120 MB.
CACHED_WORDS = 1 << 21
KEY = ["doc_id", "occurrence"]
KEYS_PER_PART = 1 << 16

_HASH_COLUMNS = ["key_hash", "fingerprint"]
_LOCATION_COLUMNS = ["shard", "offset", "n_tokens"]
_LOCATION_SCHEMA = "shard int, offset long, n_tokens int"

type _Batches = Iterator[pa.RecordBatch]


class TokenStore:
    """An existing token store in ``folder``, keyed by ``doc_id`` and ``occurrence``."""

    def __init__(self, spark: SparkSession, folder: str):
        location = Folder(spark, folder)
        self._spark = spark
        self.folder = location.qualified()
        self._manifest = Manifest.from_json(location.read_text(MANIFEST_FILE))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        end_id: int,
        tokenizer: str | None = None,
        keys_per_part: int = KEYS_PER_PART,
    ) -> "TokenStore":
        """Tokenize each ``text`` in full, append ``end_id`` and write in ascending ``doc_id`` order.

        Writes one shard per shuffle partition. Null or empty text is stored as just ``end_id``.
        Null document IDs sort last. Rows with a duplicate ID, including null, are all stored,
        ordered by text hash and numbered from 1 in ``occurrence``. Other columns are ignored, and
        empty input produces an empty store. Raises ``FileExistsError`` if the folder already
        contains a store.
        """
        spark = docs.sparkSession
        spec = read_tokenizer(tokenizer)
        location = Folder(spark, folder)
        if location.has(MANIFEST_FILE):
            raise FileExistsError(f"{folder} holds a token store already")
        if not 0 <= end_id < 2**31:
            raise ValueError(f"{end_id} is no token id")
        max_token_id = max(end_id, *Tokenizer.from_str(spec).get_vocab().values())
        id_type = "<u2" if max_token_id < 2**16 else "<u4"
        prepare_workers(spark)
        write_shard = partial(_write_shard, location.qualified(), spec, end_id, id_type)
        entries = _sort_documents(docs).mapInArrow(
            write_shard, f"doc_id long, {_LOCATION_SCHEMA}, attempt string"
        )
        entries = materialize(entries, "token-entries")
        doc_groups = build_ordered_groups(
            entries.drop("attempt"), ["doc_id"], ["shard", "offset"]
        )
        contents = write_table(
            doc_groups.add(occurrence=running_count()).rows, folder, "contents"
        )
        num_parts = max(math.ceil(contents.count() / keys_per_part), 1)
        _publish_directory(
            location,
            INDEX,
            _write_index(contents, location.qualified(), num_parts),
            num_parts,
        )
        _publish_directory(
            location, SHARD, entries.groupBy("shard", "attempt").sum("n_tokens")
        )
        location.publish_text(MANIFEST_FILE, Manifest(id_type, num_parts).to_json())
        return cls(spark, folder)

    def keys(self) -> DataFrame:
        """Read all document keys from the contents table, since the index does not store them."""
        return self._spark.read.parquet(table_location(self.folder, "contents")).select(
            KEY
        )

    def lookup(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return the global ``start`` offset, ``n_tokens`` and ``token_ids`` for each key found.

        Only the keys are shuffled: first by index partition, then by shard. Token IDs are returned
        as an array or, if ``packed``, as little-endian unsigned 32-bit integers.
        """
        prepare_workers(self._spark)
        key_schema = "doc_id long, occurrence long"
        hashed_keys = _with_key_hashes(keys.select(KEY), self._manifest.parts)
        locations = _partition_by_file(hashed_keys, "part").mapInArrow(
            partial(_locate_documents, self.folder), f"{key_schema}, {_LOCATION_SCHEMA}"
        )
        return _partition_by_file(locations, "shard", "offset").mapInArrow(
            partial(_fetch_tokens, self.folder, packed),
            f"{key_schema}, start long, n_tokens long, token_ids {ids_type(packed)}",
        )


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort by ``doc_id``, with tiebreakers that let skewed IDs and duplicate rows span partitions."""
    df = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("origin")
    )
    return df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "origin").drop(
        "origin"
    )


def _with_key_hashes(keys: DataFrame, num_parts: int) -> DataFrame:
    def hash_key(salt: int) -> Column:
        return xxhash64(lit(salt).cast("long"), *KEY)

    return (
        keys.withColumns({name: col(name).cast("long") for name in KEY})
        .withColumns(dict(zip(_HASH_COLUMNS, map(hash_key, KEY_SALTS))))
        .withColumn("part", shiftrightunsigned("key_hash", 1) % num_parts)
    )


def _partition_by_file(
    df: DataFrame, file_column: str, *sort_columns: str
) -> DataFrame:
    """Partition and sort rows by file. The rebalance hint lets Spark split skewed partitions."""
    return df.hint("rebalance", file_column).sortWithinPartitions(
        file_column, *sort_columns
    )


def _publish_directory(
    location: Folder, kind: str, files: DataFrame, min_entries: int = 0
) -> None:
    """Write each file's attempt, size and start, indexed by file number so readers can seek to it."""
    file_numbers, attempts, sizes = (
        column.to_numpy() for column in files.toArrow().columns
    )
    directory = np.zeros(max(file_numbers.max(initial=-1) + 1, min_entries), FILE_DTYPE)
    directory["attempt"][file_numbers], directory["size"][file_numbers] = (
        attempts,
        sizes,
    )
    directory["start"] = np.cumsum(directory["size"]) - directory["size"]
    location.publish(f"{kind}.directory", directory.tobytes())


def _write_index(contents: DataFrame, folder: str, num_parts: int) -> DataFrame:
    def write_part(entries: pa.Table) -> pa.Table:
        part = entries["part"][0].as_py()
        keys = _keys(entries)
        perfect_hash = PerfectHash.of_keys(keys)
        slots = np.empty(len(keys), SLOT_DTYPE)
        slots[perfect_hash.numbers(keys)] = _to_slots(
            entries, [*_LOCATION_COLUMNS, "fingerprint"]
        )
        files = TokenFiles(folder)
        attempt = uuid.uuid4().hex
        for suffix, payload in (
            (".mph", perfect_hash.to_bytes()),
            (".slots", slots.tobytes()),
        ):
            with files.create(file_stem(INDEX, part, attempt) + suffix) as file:
                file.write(payload)
        return pa.table({"part": [part], "attempt": [attempt], "size": [len(keys)]})

    by_part = _with_key_hashes(contents, num_parts).groupBy("part")
    return by_part.applyInArrow(write_part, "part long, attempt string, size long")


def _write_shard(
    folder: str, spec: str, end_id: int, id_type: str, batches: _Batches
) -> _Batches:
    chunks = slices(batches, "text")
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    attempt = uuid.uuid4().hex
    tokens_written = 0
    with TokenFiles(folder).create(f"{file_stem(SHARD, shard, attempt)}.ids") as file:
        for chunk in chain([first_chunk], chunks):
            tokens = _load_encoder(spec).encode(chunk["text"])
            ids = np.insert(tokens.ids.astype(id_type), tokens.offsets[1:], end_id)
            file.write(ids)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": tokens_written
                    + np.arange(len(chunk))
                    + tokens.offsets[:-1],
                    "n_tokens": np.diff(tokens.offsets).astype(np.int32) + 1,
                    "attempt": pa.repeat(attempt, len(chunk)),
                }
            )
            tokens_written += len(ids)


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> WordCache:
    # Each task gets one core, but by default the library starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> TokenIds:
        encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return TokenIds.of_lists([encoding.ids for encoding in encodings])

    return WordCache(tokenizer_json, encode, CACHED_WORDS)


def _locate_documents(folder: str, batches: _Batches) -> _Batches:
    reader = TokenReader(folder)
    for batch in _split_by_file(batches, "part"):
        is_found, slots = reader.slots(batch["part"][0].as_py(), _keys(batch))
        found = batch.select(KEY).filter(pa.array(is_found))
        yield pa.record_batch(
            [*found.columns, *(slots[name] for name in _LOCATION_COLUMNS)],
            KEY + _LOCATION_COLUMNS,
        )


def _fetch_tokens(folder: str, packed: bool, batches: _Batches) -> _Batches:
    reader = TokenReader(folder)
    for batch in _split_by_file(batches, "shard"):
        slots = _to_slots(batch, _LOCATION_COLUMNS)
        shard_start = reader.shard_start(batch["shard"][0].as_py())
        for start, end in split_ranges_by_size(slots["n_tokens"], SLICE_BYTES // 4):
            chunk = slots[start:end]
            tokens = TokenIds.of_lengths(reader.ids(chunk), chunk["n_tokens"])
            columns = {name: batch[name][start:end] for name in KEY} | {
                "start": shard_start + chunk["offset"],
                "n_tokens": chunk["n_tokens"].astype(np.int64),
                "token_ids": tokens.to_arrow(packed),
            }
            yield pa.record_batch(columns)


def _split_by_file(batches: _Batches, file_column: str) -> _Batches:
    return (
        batch[start:end]
        for batch in batches
        for start, end in find_runs(batch[file_column].to_numpy())
    )


def _keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in _HASH_COLUMNS]).view(
        np.uint64
    )


def _to_slots(rows: pa.Table | pa.RecordBatch, fields: list[str]) -> np.ndarray:
    slots = np.zeros(len(rows), SLOT_DTYPE)
    for name in fields:
        slots[name] = rows[name].to_numpy()
    return slots
