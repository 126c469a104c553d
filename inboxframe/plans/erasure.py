"""Job that processes data erasure (right to be forgotten) requests."""

import hashlib
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from inboxframe.distributed.checkpoints import scratch_scope
from inboxframe.operators.erasure import erase_people
from inboxframe.schemas import SCHEMAS
from inboxframe.sources.folders import Folder
from inboxframe.sources.inputs import read_inputs
from inboxframe.sources.tables import (
    resolve_output_folder,
    table_location,
    write_table,
    write_tables,
)

PUBLISHED_DIR = "tables"
REPORT_TABLE = "erasure_report"

_REQUEST_FILE = "request.json"


def erase_contact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    names: Sequence[str] = (),
    phones: Sequence[str] = (),
) -> DataFrame:
    """Copy all tables without the given contacts and numbers, and report erased rows per table.

    ``<output>/tables`` becomes a data folder whose files contain no erased rows. A stored log and
    its archive are merged into ``messages``. The output is published atomically by a folder rename.
    Rerunning the same request completes it, or returns the existing report if already published.
    The caller is responsible for deleting the input data.
    """
    if isinstance(names, str) or isinstance(phones, str) or not (names or phones):
        raise ValueError("Give a list of names or a list of phones to erase")
    folder = Folder(spark, resolve_output_folder(spark, output, "erase_contact"))
    published_path = f"{folder.qualified()}/{PUBLISHED_DIR}"
    request = [
        Folder(spark, data_dir).qualified(),
        sorted(set(names)),
        sorted(set(phones)),
    ]
    if folder.has(PUBLISHED_DIR):
        salt, digest = json.loads(
            Folder(spark, published_path).read_text(_REQUEST_FILE)
        )
        if digest != _hash_request(request, salt):
            raise ValueError(
                f"{published_path} is the result of another request; use another folder"
            )
    else:
        salt = uuid.uuid4().hex
        staging_dir = f"draft-{uuid.uuid4().hex}"
        staging_path = f"{folder.qualified()}/{staging_dir}"
        _write_erased_tables(spark, data_dir, staging_path, names, phones)
        Folder(spark, staging_path).publish_text(
            _REQUEST_FILE, json.dumps([salt, _hash_request(request, salt)])
        )
        folder.rename(staging_dir, PUBLISHED_DIR)
    return spark.read.parquet(table_location(published_path, REPORT_TABLE))


def _write_erased_tables(
    spark: SparkSession,
    data_dir: str,
    location: str,
    names: Sequence[str],
    phones: Sequence[str],
) -> None:
    tables = dict(zip(SCHEMAS, read_inputs(spark, data_dir, *SCHEMAS)))
    # Clean up the scratch tables afterwards because they contain the numbers being erased.
    with scratch_scope(spark):
        written_tables = write_tables(location, **erase_people(tables, names, phones))
    row_counts = (
        df.agg(count("*").alias("size")).select("size", lit(name), lit(is_kept))
        for name, written_df in zip(tables, written_tables)
        for df, is_kept in ((tables[name], False), (written_df, True))
    )
    row_count = col("size")
    is_kept = col("is_kept")
    report = (
        reduce(DataFrame.union, row_counts)
        .toDF("size", "table_name", "is_kept")
        .groupBy("table_name")
        .agg(
            F.sum(when(is_kept, -row_count).otherwise(row_count)).alias("erased_rows"),
            F.sum(when(is_kept, row_count)).alias("kept_rows"),
        )
    )
    write_table(report, location, REPORT_TABLE)


def _hash_request(request: list, salt: str) -> str:
    """Fingerprint a request with a slow hash so its phone numbers are costly to brute-force."""
    return hashlib.scrypt(
        json.dumps(request).encode(), salt=salt.encode(), n=2**14, r=8, p=1
    ).hex()
