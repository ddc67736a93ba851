"""Start a Spark session and run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each form reads only a fraction of a split, so the default size would produce small files.
    "spark.sql.files.maxPartitionBytes": "512m",
    # Each form generates its own classes, overflowing the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for each Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8
_METHOD_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_BYTES = 8000


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("formloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Limit the size of generated methods, unless the session already sets a limit.

    Whole-stage codegen fuses a stage's operators into one method, and the JVM does not JIT-compile
    methods over 8,000 bytes. A few dozen computed columns are enough to exceed that.
    """
    if spark.conf.get(_METHOD_SETTING, None) is None:
        spark.conf.set(_METHOD_SETTING, _MAX_COMPILED_BYTES)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run Spark actions concurrently, so that small ones don't leave the cluster idle.

    On failure, pending actions are cancelled and the first error is raised once running ones end.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
