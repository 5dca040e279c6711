"""Loading exports into stored tables, idempotently, and merging telemetry into the device table.

* ``ingest_documents`` stores a document export in a table partitioned by UTC
  date, each ``_id`` once.  It appends only documents the table does not hold
  yet, and looks for them only in the dates of the new batch.  A rerun, or a
  rerun after a stop part-way, appends exactly what is missing.
* ``load_clinical_tables`` checks the clinical tables against their declared
  schemas, stores each whole in a folder of its own and registers it under
  its name.
* ``merge_device_state`` upserts the latest telemetry into a stored device
  table partitioned by a hash bucket of ``device_id``.  It writes new versions
  of the buckets whose rows change and switches to them last, so a stop at any
  point leaves the old table, and a rerun on the same input writes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake import schemas
from pulselake.functions import one_per_id, utc_date
from pulselake.session import checkpoint_dir, output_root
from pulselake.sources.sinks import new_run_folder, write_new
from pulselake.sources.tables import load_table, read_if_exists, table_path
from pulselake.sources.versioned import current_versions, replace_buckets, rows_in_force

DEVICE_STATE_BUCKETS = 64


def location_key(location: str) -> str:
    """A short stable name for an input location, so stored tables of different inputs never mix."""
    return hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]


def ingested_location(spark: SparkSession, location: str) -> str:
    """Default folder of the ingested tables of an export location.

    It holds ``<name>.parquet`` for each ingested table, so it is itself a
    location every job can read; the documents there are unique per ``_id``,
    so analyses can be called with ``unique=True``.
    """
    return f"{output_root(spark)}/ingest/{location_key(location)}"


def touched_values(docs: DataFrame, col: str) -> list:
    """Distinct values of a partition column in a batch (dates or buckets: a short list, never rows)."""
    return [r[0] for r in docs.select(col).distinct().collect()]


def not_stored(docs: DataFrame, stored: DataFrame | None, partition_col: str) -> DataFrame:
    """The documents whose ``_id`` the stored table lacks; only the partitions of ``docs`` are read."""
    if stored is None:
        return docs
    touched = stored.where(F.col(partition_col).isin(touched_values(docs, partition_col)))
    return docs.join(touched.select("_id", partition_col), ["_id", partition_col], "left_anti")


def ingest_documents(spark: SparkSession, docs: DataFrame, path: str, date_col: str,
                     time_col: str = "timestamp") -> DataFrame:
    """Append the documents of ``docs`` not yet stored at ``path``, partitioned by ``date_col``; return the table."""
    batch = not_stored(docs.withColumn(date_col, utc_date(time_col)), read_if_exists(spark, path), date_col)
    batch = one_per_id(batch)
    # Rebalance lets adaptive execution size the write tasks per date: no
    # thousands of tiny files, and a busy day is split across tasks.
    batch.hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)
    return spark.read.parquet(path).select(*docs.columns, date_col)


def _ingest_table(spark: SparkSession, location: str, name: str, date_col: str, path: str | None) -> DataFrame:
    src = spark.read.schema(schemas.TIME_SERIES_TABLES[name]).parquet(table_path(location, name))
    path = path or table_path(ingested_location(spark, location), name)
    return ingest_documents(spark, src, path, date_col)


def load_sensor_readings(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Store the sensor-reading export once per ``_id``, partitioned by ``reading_date``."""
    return _ingest_table(spark, location, "sensor_readings_ts", "reading_date", path)


def load_device_status(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Store the device-status export once per ``_id``, partitioned by ``status_date``."""
    return _ingest_table(spark, location, "device_status_ts", "status_date", path)


LOAD_SENSOR_READINGS_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS reading_date FROM sensor_readings_ts
"""

LOAD_DEVICE_STATUS_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', "timestamp") AS DATE) AS status_date FROM device_status_ts
"""


def read_declared(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table and check it against its declared schema.

    Fails when a declared column is missing or its stored type cannot be read
    as the declared one (numbers widen, anything else must match).
    """
    df = spark.read.parquet(table_path(location, name))
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schemas.ALL_TABLES[name].fields:
        if field.name not in stored:
            raise ValueError(f"{name}: column {field.name} is missing")
        have = stored[field.name]
        ok = have == field.dataType or (
            isinstance(field.dataType, (T.IntegerType, T.LongType, T.DoubleType))
            and isinstance(have, (T.ByteType, T.ShortType, T.IntegerType))) or (
            isinstance(field.dataType, T.DoubleType) and isinstance(have, (T.FloatType, T.LongType)))
        if not ok:
            raise ValueError(f"{name}: column {field.name} is {have.simpleString()}, "
                             f"declared {field.dataType.simpleString()}")
        cols.append(F.col(field.name).cast(field.dataType))
    return df.select(*cols)


def key_report(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, row_count, null_key_count, duplicate_key_count (key = first column)."""
    key = F.col(df.columns[0])
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.count(F.when(key.isNull(), 1)).alias("null_key_count"),
                  (F.count(F.lit(1)) - F.count(F.when(key.isNull(), 1)) - F.count_distinct(key))
                  .alias("duplicate_key_count"))


def load_clinical_tables(spark: SparkSession, location: str, database: str = "clinical",
                         output: str | None = None) -> DataFrame:
    """Store the seven clinical tables whole, register them as ``<database>.<name>`` and report key checks."""
    out = output or new_run_folder(spark, "clinical_tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    reports = []
    for name in schemas.CLINICAL_TABLES:
        folder = write_new(read_declared(spark, location, name), f"{out}/{name}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet")
        reports.append(key_report(name, spark.table(f"{database}.{name}")))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report


LOAD_CLINICAL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {key} IS NULL) AS null_key_count, "
    f"COUNT(*) - COUNT(*) FILTER (WHERE {key} IS NULL) - COUNT(DISTINCT {key}) AS duplicate_key_count FROM {name}"
    for name, key in ((n, s.fieldNames()[0]) for n, s in schemas.CLINICAL_TABLES.items()))


def dataset_overview(spark: SparkSession, location: str, fmt_paths: dict[str, str] | None = None) -> DataFrame:
    """Collections read, distinct documents summed over them, and their storage in MB (bytes / 1024², 1 decimal).

    File sizes come from the ``binaryFile`` source with only its ``length``
    column selected, so no file content is read.
    """
    paths = fmt_paths or {name: table_path(location, name) for name in schemas.TIME_SERIES_TABLES}
    parts = []
    for name, path in paths.items():
        docs = spark.read.parquet(path).agg(F.count_distinct("_id").alias("docs"))
        parts.append(docs.select(F.lit(1).alias("tables"), "docs", F.lit(0).cast("long").alias("bytes")))
        sizes = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
                 .agg(F.sum("length").alias("bytes")))
        parts.append(sizes.select(F.lit(0).alias("tables"), F.lit(0).cast("long").alias("docs"), "bytes"))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.agg(F.sum("tables").cast("long").alias("collections"), F.sum("docs").cast("long").alias("total_docs"),
                    F.round(F.sum("bytes") / (1024.0 * 1024.0), 1).alias("storage_mb"))


UPSERT_DEVICE_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM device_status_ts WHERE device_id IS NOT NULL),
l AS (SELECT device_id,
             arg_max(battery_level, ("timestamp", _id)) FILTER (WHERE battery_level IS NOT NULL) AS b,
             arg_max(network_status, ("timestamp", _id)) FILTER (WHERE network_status IS NOT NULL) AS s,
             MAX("timestamp") AS t
      FROM d GROUP BY device_id)
SELECT coalesce(h.device_id, l.device_id) AS device_id, h.user_id, h.device_type,
       coalesce(l.b, h.battery_level) AS battery_level, coalesce(l.s, h.network_status) AS network_status,
       h.activation_time, l.t AS status_time
FROM health_monitor_device h FULL OUTER JOIN l ON h.device_id = l.device_id
"""


def _reports_by_device(status: DataFrame) -> DataFrame:
    """Per device: the latest documents with a battery and with a status, and the time of the latest document."""
    docs = one_per_id(status.where(F.col("device_id").isNotNull())
                      .select("_id", "timestamp", "device_id", "battery_level", "network_status"))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("timestamp", "_id", F.col(c).alias("value")))).alias(name)
              for c, name in (("battery_level", "battery_report"), ("network_status", "status_report"))]
    return docs.groupBy("device_id").agg(*latest, F.max("timestamp").alias("status_time"))


DEVICE_COLUMNS = ["device_id", "user_id", "device_type", "battery_level", "network_status", "activation_time",
                  "status_time"]


def merge_device_state(spark: SparkSession, devices: DataFrame, status: DataFrame, path: str,
                       buckets: int = DEVICE_STATE_BUCKETS) -> DataFrame:
    """Upsert the latest telemetry into the stored device table at ``path`` and return the table.

    Owner, type and activation time always follow ``devices``.  The table
    remembers which documents its battery and status came from, so an older
    export merged later changes nothing.  Only changed buckets are replaced
    (``sources.versioned``).  ``buckets`` must stay the same for one path.
    """
    checkpoint_dir(spark)
    versions = current_versions(spark, path)
    stored = rows_in_force(spark, path, versions)
    state = ["device_id", "battery_report", "status_report", "status_time"]
    reports = _reports_by_device(status)
    if stored is not None:
        reports = (reports.unionByName(stored.where(F.col("status_time").isNotNull()).select(*state))
                   .groupBy("device_id").agg(*[F.max(c).alias(c) for c in state[1:]]))
    base = devices.select("device_id", "user_id", "device_type", F.col("battery_level").alias("_battery"),
                          F.col("network_status").alias("_status"), "activation_time")
    merged = (base.join(reports, "device_id", "full_outer")
              .withColumn("battery_level", F.coalesce("battery_report.value", "_battery"))
              .withColumn("network_status", F.coalesce("status_report.value", "_status"))
              .select(*DEVICE_COLUMNS, "battery_report", "status_report",
                      F.pmod(F.xxhash64("device_id"), F.lit(buckets)).cast("int").alias("bucket"))).checkpoint()
    # A bucket is unchanged when its old and new rows have the same number and the same sum of row hashes.
    digest = F.sum(F.xxhash64(*DEVICE_COLUMNS, "battery_report", "status_report").cast("decimal(38,0)"))
    digests = merged.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))
    new = {r.bucket: (r.n, r.digest) for r in digests.collect()}
    old = {} if stored is None else {
        r.bucket: (r.n, r.digest)
        for r in stored.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).collect()}
    changed = [b for b in sorted(new.keys() | old.keys()) if new.get(b) != old.get(b)]
    if changed:
        versions = replace_buckets(spark, merged.where(F.col("bucket").isin(changed)), path, changed, versions)
        stored = rows_in_force(spark, path, versions)
    return (merged if stored is None else stored).select(*DEVICE_COLUMNS)


def upsert_device_state(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Merge the latest device telemetry under ``location`` into its stored device table."""
    path = path or f"{output_root(spark)}/state/{location_key(location)}/device_state"
    return merge_device_state(spark, load_table(spark, location, "health_monitor_device"),
                              load_table(spark, location, "device_status_ts"), path)
