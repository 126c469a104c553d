"""Token store file format and key lookups without Spark. All numbers are little-endian.

- ``shard-*.ids`` contains only token ids, 16 or 32 bits wide, so a trainer can memory-map it.
- ``index-*.mph`` is a ``PerfectHash`` of the keys in one index partition.
- ``index-*.slots`` contains a ``SLOT_DTYPE`` record for each value of that perfect hash.
- ``shard.directory`` and ``index.directory`` contain a ``FILE_DTYPE`` record for each shard and
  partition, identifying the committed attempt. Other files are left over from failed tasks.
- ``manifest.json`` is written last.
"""

import json
import struct
from dataclasses import asdict, dataclass
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem

from inboxframe.llm.perfect_hash import ABSENT, PerfectHash

MANIFEST_FILE = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
# ``size`` is the number of token ids or keys in a file, and ``start`` the total in preceding files.
FILE_DTYPE = np.dtype([("attempt", "S32"), ("start", "<i8"), ("size", "<i8")])
SHARD, INDEX = "shard", "index"
# A key is hashed twice. The first hash selects the partition, and the second is its fingerprint.
KEY_SALTS = (1, 2)
# Up to this many slots are read individually. Beyond that, reading the whole file is cheaper.
MAX_SINGLE_READS = 64

_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Manifest:
    """Store metadata: the NumPy dtype of the token ids and the number of index partitions."""

    id_type: str
    parts: int

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        """Parse a manifest serialized by ``to_json``."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(asdict(self))


def file_stem(kind: str, file_number: int, attempt: str) -> str:
    """Return an attempt's file name, without extension, for a ``SHARD`` or ``INDEX`` partition."""
    return f"{kind}-{file_number:06}-{attempt}"


class TokenFiles:
    """File access for a folder on any file system that Arrow supports."""

    def __init__(self, folder: str):
        if folder.startswith("file:") or "://" not in folder:
            self._system = LocalFileSystem()
            self._path = folder.removeprefix("file:")
        else:
            self._system, self._path = FileSystem.from_uri(quote(folder, safe=":/@"))

    def create(self, name: str) -> pa.NativeFile:
        """Open a file for writing."""
        self._system.create_dir(self._path)
        return self._system.open_output_stream(f"{self._path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._system.open_input_file(f"{self._path}/{name}")

    def read(self, name: str) -> bytes:
        """Read the full contents of a file."""
        with self.open(name) as file:
            return file.read()


class TokenReader:
    """A reader that looks up a document with a few small reads, regardless of store size."""

    def __init__(self, folder: str):
        self._files = TokenFiles(folder)
        self.manifest = Manifest.from_json(self._files.read(MANIFEST_FILE).decode())
        self._file = lru_cache(maxsize=4096)(self._read_file_entry)
        self._function = lru_cache(maxsize=256)(self._read_function)

    def get(self, doc_id: int | None, occurrence: int = 1) -> np.ndarray | None:
        """Return the token ids for a 1-based occurrence of ``doc_id``, or None if not found."""
        key = [_key_hash(salt, doc_id, occurrence) for salt in KEY_SALTS]
        is_found, slots = self.slots(self.part_of(key[0]), np.array([key], np.uint64))
        return self.ids(slots) if is_found[0] else None

    def part_of(self, partition_hash: int) -> int:
        """Return the index partition for a key, given its first hash."""
        return (partition_hash >> 1) % self.manifest.parts

    def shard_files(self) -> list[str]:
        """Return the names of the token id files in document order."""
        attempts = np.frombuffer(self._files.read(f"{SHARD}.directory"), FILE_DTYPE)[
            "attempt"
        ]
        numbered = enumerate(attempts.astype(str))
        return [
            f"{file_stem(SHARD, shard, attempt)}.ids"
            for shard, attempt in numbered
            if attempt
        ]

    def shard_start(self, shard: int) -> int:
        """Return the total number of tokens in all preceding shards."""
        return self._file(SHARD, shard)[1]

    def slots(self, partition: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashed keys in one partition. Returns a membership mask and the matched slots."""
        stem, _ = self._file(INDEX, partition)
        if stem is None:
            return np.zeros(len(keys), bool), np.empty(0, SLOT_DTYPE)
        hash_values = self._function(stem).numbers(keys)
        slot_idx = np.maximum(hash_values, 0)
        with self._files.open(f"{stem}.slots") as file:
            if len(keys) <= MAX_SINGLE_READS:
                chunks = (
                    file.read_at(SLOT_DTYPE.itemsize, i * SLOT_DTYPE.itemsize)
                    for i in slot_idx.tolist()
                )
                slots = np.frombuffer(b"".join(chunks), SLOT_DTYPE)
            else:
                slots = np.frombuffer(file.read(), SLOT_DTYPE)[slot_idx]
        is_found = (hash_values != ABSENT) & (slots["fingerprint"] == keys[:, 1])
        return is_found, slots[is_found]

    def ids(self, slots: np.ndarray) -> np.ndarray:
        """Read and concatenate the token ids for ``slots``, which must all belong to one shard."""
        stem, _ = self._file(SHARD, int(slots["shard"][0]))
        width = np.dtype(self.manifest.id_type).itemsize
        ranges = zip(slots["offset"].tolist(), slots["n_tokens"].tolist())
        with self._files.open(f"{stem}.ids") as file:
            chunks = (
                file.read_at(length * width, offset * width)
                for offset, length in ranges
            )
            return np.frombuffer(b"".join(chunks), self.manifest.id_type)

    def _read_file_entry(self, kind: str, file_number: int) -> tuple[str | None, int]:
        with self._files.open(f"{kind}.directory") as directory:
            entry = directory.read_at(
                FILE_DTYPE.itemsize, file_number * FILE_DTYPE.itemsize
            )
        attempt, start, _ = np.frombuffer(entry, FILE_DTYPE).item()
        return (
            file_stem(kind, file_number, attempt.decode()) if attempt else None
        ), start

    def _read_function(self, stem: str) -> PerfectHash:
        return PerfectHash.from_bytes(self._files.read(f"{stem}.mph"))


def _key_hash(*values: int | None) -> int:
    """Compute Spark's ``xxhash64`` of 64-bit integers as an unsigned value.

    Each value's hash seeds the next, and nulls are skipped.
    """
    digest = _SPARK_HASH_SEED
    for value in values:
        if value is not None:
            digest = xxhash.xxh64_intdigest(struct.pack("<q", value), digest)
    return digest
