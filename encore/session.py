"""Session-level helpers: where materialised intermediate data goes.

Jobs cut lineage either with ``DataFrame.checkpoint()`` or by writing a
table.  Both go under the cluster's shared checkpoint folder, which is read
from the session (``spark.checkpoint.dir``); the library never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")


class CheckpointDirUnset(RuntimeError):
    """Raised when a job needs durable scratch space and none is configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    Uses the context's checkpoint directory when one has been set, else the
    ``spark.checkpoint.dir`` setting (and registers it with the context so
    that ``DataFrame.checkpoint()`` works).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirUnset(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/encore/{purpose}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    """Partition count for range-partitioned sorts: the session's shuffle
    partition setting, which a cluster sizes to its data."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent driver-side actions (each launching its own Spark
    jobs) from a small thread pool, so that their jobs share the cluster
    instead of queueing one after another.  Returns results by name; the
    first error is raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
