"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate
tables use the folder the cluster names in ``spark.checkpoint.dir``. It is
read from the session; only when it is unset (a bare local session, as in
tests) is a private folder chosen.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def build_session(master: str = "local[*]", app_name: str = "valuerank",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the jobs expect.

    AQE is on so small shuffles coalesce and skewed join partitions split;
    the UI is off; timestamps are read and written without a zone shift.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset.

    Only a local session may fall back to a private temporary folder; on a
    cluster an unset ``spark.checkpoint.dir`` is an error, because files on
    one machine's disk are not visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is unset: name a folder every executor "
                           "shares (for example on HDFS or object storage)")
    # A single-machine session: its own disk is shared by every task.
    local = tempfile.mkdtemp(prefix="valuerank-ckpt-")
    sc.setCheckpointDir(local)
    return local


def _is_spark_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder to the
    # configured directory; the shared root is its parent.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
    except ValueError:
        return False
    return True


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint root for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/valuerank/{name}-{uuid.uuid4().hex}"


def store_path(spark: SparkSession, source: str) -> str:
    """The folder, under the shared checkpoint root, of the store that jobs over ``source`` write to.

    It is the same for every run over ``source``, so a rerun finds what an
    earlier run stored.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/valuerank/stores/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def in_parallel(spark: SparkSession, calls: list[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions from threads so their jobs share the cluster.

    Results come back in order; the first failure is raised after every call
    has ended, so no write is left running unobserved.
    """
    with ThreadPoolExecutor(max_workers=max(len(calls), 1)) as pool:
        # Threads carry the caller's local properties (job group, scheduler pool).
        carry = inheritable_thread_target(spark)
        futures = [pool.submit(carry(call)) for call in calls]
        wait(futures)
    return [f.result() for f in futures]
