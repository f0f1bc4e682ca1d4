"""Session defaults and the shared work folder.

Jobs that cut lineage or keep streaming progress write under the folder
the cluster names in ``spark.checkpoint.dir``.  A local session without
that setting gets a fresh folder of its own, so tests and laptop runs work
without configuration; a cluster session must name a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "ratinglens",
                  shuffle_partitions: int = 8, driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the library's plans are tuned for.

    In local mode the driver is the only executor, so its heap is the
    memory of the whole job.
    """
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ratinglens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder.

    Used inside iterative loops so each step's plan stays short and a lost
    executor recomputes from the last checkpoint rather than from the start.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table in a fresh folder of the shared root; read it back.

    Used where one large intermediate result feeds several branches of a
    plan: it is computed once, its lineage is cut, and readers get column
    pruning and statistics from the parquet files.  Shuffle files are deleted
    as soon as the table is written, since nothing reads them again.  Spark
    ``settings`` hold while the table is written.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    settings = {SHUFFLE_CLEANUP: "true"} | (settings or {})
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.parquet(path)
