"""Ship the formloom package to the executors so it does not need to be installed there."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

from pyspark.sql import SparkSession

from formloom.sources.scratch import scratch_path
from formloom.sources.storage import Storage

_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors once per session. Call before using it in a task."""
    with _SHIP_LOCK:
        _ship(spark)


@lru_cache(maxsize=1)
def _ship(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    path = f"{scratch_path(spark, __package__)}.zip"
    Storage(spark, path).create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def _iter_module_sources(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
