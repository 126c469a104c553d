"""Parquet tables with atomic multi-table commits.

Overwriting a folder in place loses data if the run fails. Instead, every write goes to a new
folder, and a small versioned manifest lists the folders that make up each table. Readers use the
latest manifest, so they never see a partial commit. Files are never deleted. Only one writer may
be active at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from inboxframe.distributed.checkpoints import materialize
from inboxframe.distributed.joins import join_null_safe, prefilter_by_keys
from inboxframe.sources.folders import Folder
from inboxframe.sources.tables import empty_dataframe

# Small pages and row groups minimize the data scanned by a key lookup in a sorted table.
SORTED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 16 * 1024 * 1024,
}

_DATA_PREFIX = "data/"


@dataclass(frozen=True)
class Part:
    """A manifest entry: a folder, the version that added it, and SQL filters on its rows."""

    folder: str
    version: int
    conditions: Sequence[str] = ()

    @property
    def condition(self) -> str:
        """All conditions combined with AND, or ``true`` if there are none."""
        return " AND ".join(f"({condition})" for condition in self.conditions) or "true"


class TableSet:
    """Tables under one folder. Changes are visible only to this instance until ``commit``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.version = 0
        self.notes: dict = {}
        self.parts: dict[str, list[Part]] = {}
        self._schemas: dict[str, dict] = {}
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        self._manifests = Folder(spark, f"{location}/manifests")
        if latest_file := self._manifests.last_name("[0-9]*.json"):
            manifest = json.loads(self._manifests.read_text(latest_file))
            self.version = int(latest_file.removesuffix(".json"))
            self.notes = manifest["notes"]
            self._schemas = manifest["schemas"]
            for name, parts in manifest["parts"].items():
                self.parts[name] = [Part(**part) for part in parts]

    def __contains__(self, name: str) -> bool:
        return name in self.parts

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self._schemas[name])

    def read(self, *names: str) -> DataFrame:
        """Read one or more tables with the same schema into a single DataFrame."""
        return self.scan(
            names[0], (part for name in names for part in self.parts[name])
        )

    def scan(self, name: str, parts: Iterable[Part]) -> DataFrame:
        """Read the given parts with a table's schema, scanning each folder only once."""
        schema = self.schema(name)
        conditions_by_path = defaultdict(list)
        paths_by_predicate = defaultdict(list)
        for part in parts:
            conditions_by_path[self.path(part.folder)].append(f"({part.condition})")
        for path, conditions in conditions_by_path.items():
            paths_by_predicate[" OR ".join(conditions)].append(path)
        scans = [
            self._files(paths, schema).filter(predicate)
            for predicate, paths in paths_by_predicate.items()
        ]
        return reduce(
            DataFrame.unionByName, scans or [empty_dataframe(self.spark, schema)]
        )

    def missing_from(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        if name not in self:
            return df
        df = materialize(df, "offered")
        existing_keys_df = prefilter_by_keys(
            self.read(name).select(*key_cols), df.select(*key_cols)
        )
        return join_null_safe(df, existing_keys_df, key_cols, "left_anti")

    def new_folder(self, under: str | None = None) -> str:
        """Generate a unique folder path inside ``under``, or inside the table set by default."""
        prefix = f"{Folder(self.spark, under).qualified()}/" if under else _DATA_PREFIX
        return f"{prefix}{self.version + 1:08d}-{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        """Resolve a part's folder to its storage path."""
        return (
            f"{self.location}/{folder}" if folder.startswith(_DATA_PREFIX) else folder
        )

    def add(self, name: str, schema: StructType, folder: str, *conditions: str) -> None:
        """Register an existing folder as part of a table, filtered by ``conditions``."""
        self._schemas.setdefault(name, schema.jsonValue())
        self.parts.setdefault(name, []).append(
            Part(folder, self.version + 1, conditions)
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        under: str | None = None,
        **write_options: object,
    ) -> DataFrame:
        """Append rows, optionally sorted across files by ``order``, and read them back."""
        folder = self.new_folder(under)
        writer = (
            _range_partition_and_sort(df, order).write.options(**SORTED_PARQUET_OPTIONS)
            if order
            else df.write
        )
        writer.options(**write_options).parquet(self.path(folder))
        self.add(name, df.schema, folder)
        return self._files([self.path(folder)], df.schema)

    def append_missing(
        self, name: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append rows whose key is not yet in the table and read them back."""
        return self.append(name, self.missing_from(name, df, key_cols))

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        **write_options: object,
    ) -> DataFrame:
        """Replace a table's rows and schema. Otherwise behaves like ``append``."""
        self.parts[name], self._schemas[name] = [], df.schema.jsonValue()
        return self.append(name, df, order, **write_options)

    def exclude(self, name: str, condition: str, folder: str | None = None) -> None:
        """Logically delete existing rows matching a SQL condition, optionally in one folder."""
        for index, part in enumerate(self.parts[name]):
            if folder in (None, part.folder):
                conditions = [*part.conditions, f"({condition}) IS NOT TRUE"]
                self.parts[name][index] = replace(part, conditions=conditions)

    def commit(self) -> None:
        """Commit pending changes and ``notes``. Raises ``FileExistsError`` on a write conflict."""
        parts = {name: list(map(asdict, parts)) for name, parts in self.parts.items()}
        manifest = json.dumps(
            {"parts": parts, "schemas": self._schemas, "notes": self.notes}
        )
        self._manifests.publish_text(f"{self.version + 1:08d}.json", manifest)
        self.version += 1

    def folders_in_use(self, *names: str) -> set[str]:
        """Return folders used by the named (or all) tables. Retention may expire unused folders."""
        return {
            self.path(part.folder)
            for name in names or self.parts
            for part in self.parts[name]
        }

    def _files(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read paths with a cached listing, so all reads via this instance see the same files."""
        if tuple(paths) not in self._scans:
            self._scans[tuple(paths)] = self.spark.read.schema(schema).parquet(*paths)
        return self._scans[tuple(paths)]


def build_in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate for ``exclude``. Values are hex-encoded, so any string is safe."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range partition and sort by ``order``, using the input partition ID to split hot keys."""
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return (
        tagged_df.repartitionByRange(*order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )
