"""SparkSession helpers: session creation, concurrent actions, caching and checkpointing."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("tallyfold")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps executors busy while one action waits on its straggler tasks.
    """
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that a plan can reuse it without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()
