"""Make this package importable in Spark's Python workers."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from inboxframe.distributed.checkpoints import session_scratch
from inboxframe.sources.folders import Folder


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package to all executors, including those that start later."""
    package = Path(__file__).parents[1]
    if (
        not package.is_dir()
    ):  # It was submitted as an archive, which Spark distributes itself.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    folder = Folder(spark, session_scratch(spark))
    name = f"{package.name}-{uuid.uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified()}/{name}")
