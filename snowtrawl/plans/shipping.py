"""Distribute this library to Python workers on the executors."""

from __future__ import annotations

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from snowtrawl.plans.scratch import scratch_path
from snowtrawl.sources.files import Folder


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to executors, unless it was loaded from an archive, which Spark already ships."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    parent, _, name = f"{scratch_path(spark, package_dir.name)}.zip".rpartition("/")
    folder = Folder(spark, parent)
    folder.create(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(name))
