"""Spark session helpers and the shared directory for intermediate job results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "airtally", local_cores: int | None = None
) -> SparkSession:
    """Build a session in local mode if ``local_cores`` is set, otherwise on the submitted master.

    Results do not depend on any session setting, including the time zone.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recording a Python call site for every column makes planning a micro-batch much slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A batch of the live job uses more generated classes than the default cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # With isolation on, each stream gets its own class loader and recompiles those classes.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.driver.memory", "8g")
        )
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block retain the overrides."""
    with _SETTINGS_LOCK:
        previous_values = {name: spark.conf.get(name, None) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="airtally-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_folder(spark)}/airtally/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def release_unused_broadcasts(spark: SparkSession) -> None:
    """Release the broadcasts of finished jobs, for streams that start many jobs per second.

    Spark only cleans them up after a JVM garbage collection, which it requests every 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block, letting Spark coalesce partitions to fit the data size.

    A plain cache keeps every shuffle partition, so each pass over a small summary would run
    thousands of tasks on a large cluster, and each write would produce as many files.
    """
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
