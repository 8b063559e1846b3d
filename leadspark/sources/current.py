"""Current tables and version logs over landed rows.

Parquet files cannot be updated in place, so an upsert computes the next state as
a DataFrame (previous current table plus the batch, newest version per key) and
writes it as a new table version. A version becomes visible only after its row
is appended to the table's version log, so a stopped run leaves the previous
version in force and a rerun produces the same table: loading a batch twice
changes nothing, and an old version landing late never beats a newer one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.operators.ranking import latest_by_key
from leadspark.session import table_root
from leadspark.sources.raw import RawTable

VERSION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def current_versions(rows: DataFrame, table: RawTable) -> DataFrame:
    """Newest version per source key (greatest ``version_order``, NULL lowest)."""
    return latest_by_key(rows, table.key, table.version_order)


def warehouse_dir(spark: SparkSession, raw_dir: str) -> str:
    """Folder of the tables built from one landing folder."""
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{table_root(spark)}/{tag}"


class VersionedTable:
    """A table stored as immutable versions plus an append-only log of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_versions"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(VERSION_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # the log does not exist before the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest(self) -> tuple[int, str] | None:
        """(version, path) of the newest committed version, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct("version", "path"), "version").alias("v")).first()
        if row is None or row["v"] is None:
            return None
        return int(row["v"]["version"]), row["v"]["path"]

    def committed_at(self) -> dt.datetime | None:
        """When the newest version was committed, or None."""
        log = self._log()
        return None if log is None else log.agg(F.max_by("committed_at", "version")).first()[0]

    def read(self, schema: T.StructType | str | None = None) -> DataFrame | None:
        latest = self.latest()
        if latest is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(latest[1])

    def commit(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version, then record it in the log; returns the new version."""
        latest = self.latest()
        version = 1 if latest is None else latest[0] + 1
        data_path = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data_path)
        entry = self.spark.createDataFrame(
            [(version, data_path)], "version long, path string"
        ).withColumn("committed_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return self.spark.read.schema(df.schema).parquet(data_path)


class ChangeTable:
    """A table kept as a base version and the rows that changed since, of which ``newest`` picks one for each key.

    An append writes its own rows and nothing else, so it costs what a batch costs, however large the table. Appending
    a row again changes nothing. ``fold`` writes a new base once changes outnumber the old one, so a read never sorts
    much more than the table. One process writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str, newest: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()):
        self.spark, self.newest, self.partition_by = spark, newest, partition_by
        self.base = VersionedTable(spark, f"{path.rstrip('/')}/base")
        self.changes = f"{path.rstrip('/')}/changes"

    def _changes(self) -> str:
        """The folder of what changed since the newest base; older folders are part of that base."""
        latest = self.base.latest()
        return f"{self.changes}/after-{latest[0] if latest else 0}"

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy(*self.partition_by).parquet(self._changes())

    def rows(self, schema: T.StructType | str) -> DataFrame:
        """Base and changes as stored; a key may have several rows."""
        parts = [self.base.read(schema), read_if_exists(self.spark, self._changes(), schema)]
        parts = [p for p in parts if p is not None] or [self.spark.createDataFrame([], schema)]
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self, schema: T.StructType | str) -> DataFrame:
        return self.newest(self.rows(schema))

    def fold(self, schema: T.StructType | str) -> None:
        changes, base = read_if_exists(self.spark, self._changes(), schema), self.base.read(schema)
        if changes is not None and changes.count() > (base.count() if base is not None else 0):
            self.base.commit(self.read(schema), self.partition_by)


def upsert_current(
    spark: SparkSession, table: RawTable, batch: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Merge a batch of landed rows into the current table at ``path`` as a new version."""
    target = VersionedTable(spark, path)
    previous = target.read(table.schema)
    rows = batch.select(*table.schema.fieldNames())
    if previous is not None:
        rows = previous.select(*table.schema.fieldNames()).unionByName(rows)
    return target.commit(current_versions(rows, table), partition_by)


VERSION_LOG_COLUMNS = (
    "entity_type", "entity_id", "location_id", "payload_json", "first_ingested_at", "last_ingested_at", "copies",
    "version_no",
)


def version_log_entries(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Distinct payload versions per entity with first/last ingest, copies and version number."""
    versions = rows.groupBy(*key, "payload_json").agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy(*key).orderBy(F.col("first_ingested_at").asc_nulls_first(), F.col("payload_json").asc())
    return versions.withColumn("version_no", F.row_number().over(w).cast("int"))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def append_version_log(spark: SparkSession, rows: DataFrame, path: str, key: tuple[str, ...]) -> DataFrame:
    """Append payload versions not yet logged to an append-only log; return the whole log.

    Versions already logged are never rewritten; new ones are numbered after the
    entity's last logged version, so a repeated run appends nothing.
    """
    previous = read_if_exists(spark, path)
    if previous is None:
        fresh = version_log_entries(rows, key)
    else:
        known = previous.select(*key, "payload_json")
        new_rows = rows.join(known, on=[*key, "payload_json"], how="left_anti")
        last_no = previous.groupBy(*key).agg(F.max("version_no").alias("_last"))
        fresh = version_log_entries(new_rows, key).join(last_no, on=list(key), how="left")
        fresh = fresh.withColumn(
            "version_no", (F.coalesce(F.col("_last"), F.lit(0)) + F.col("version_no")).cast("int")
        ).drop("_last")
    fresh.select(*key, "payload_json", "first_ingested_at", "last_ingested_at", "copies", "version_no").write.mode(
        "append"
    ).parquet(path)
    return spark.read.parquet(path)
