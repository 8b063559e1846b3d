"""Session settings and shared storage locations.

The engine relies on a UTC session clock (all source timestamps are UTC) and on
adaptive query execution to size shuffles and split skewed join partitions at
run time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every leadspark session needs, whatever the cluster size.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams keep a row for every key they have seen: on disk, not on the heap, and only changes go to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings leadspark depends on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "leadspark") -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def table_root(spark: SparkSession) -> str:
    """Root folder for tables the engine publishes (current tables, logs, histories).

    Uses ``leadspark.table.dir`` when set, else a ``leadspark`` folder inside the
    session's SQL warehouse, which on a cluster points at shared storage.
    """
    explicit = spark.conf.get("leadspark.table.dir", None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/leadspark"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when the session names one.

    When the session names none (a local run), a ``_checkpoints`` folder under the
    table root is registered instead, so ``DataFrame.checkpoint`` always writes to
    the same storage as the published tables rather than to a machine-local folder.
    On a cluster a missing setting is an error, as executors don't share local folders.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        value = f"{table_root(spark)}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for tables that several later steps scan (shared staging tables, the rows
    of an iterative model fit). The copy is computed in one pass, cuts the lineage
    (a lost executor re-reads the files instead of recomputing the plan), and unlike
    an RDD checkpoint still gives later readers column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
