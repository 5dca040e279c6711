"""Typed readers for the clinical tables and the time-series exports.

Tables live as ``<location>/<name>.parquet`` (a file or a folder of part
files) or as named catalog tables.  Reading with the declared schema skips
schema inference and keeps the types stable; columns a document export lacks
read as null.  Nothing is read until an action runs, so an analysis that uses
two columns of a table only scans those two.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the nine tables with its declared schema.

    ``fmt`` is ``parquet`` (``<location>/<name>.parquet``), ``json`` (an export
    folder ``<location>/<name>``, missing fields become null) or ``catalog``
    (``location`` is a database name and the table is ``location.name``).
    """
    schema = schemas.ALL_TABLES[name]
    if fmt == "catalog":
        return spark.table(f"{location}.{name}").select(*schema.fieldNames())
    if fmt == "json":
        return spark.read.schema(schema).json(f"{location.rstrip('/')}/{name}")
    return spark.read.schema(schema).parquet(table_path(location, name))


def load_collection(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a time-series collection export (``sensor_readings_ts`` or ``device_status_ts``)."""
    if name not in schemas.TIME_SERIES_TABLES:
        raise ValueError(f"{name} is not a time-series collection")
    return load_table(spark, location, name, fmt)


def load_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    schema_name: str | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read a clinical table from a relational database over JDBC, cast to its declared schema.

    Give ``partition_column`` (a numeric or date column) with bounds and a
    partition count to read in parallel ranges instead of one connection.
    Filters and column selections of the analyses are pushed into the
    database's query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option(
        "dbtable", f"{schema_name}.{name}" if schema_name else name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.ALL_TABLES[name].fields])


def read_if_exists(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None.  ``base`` is the table's root if ``path`` names some of its partitions."""
    try:
        return spark.read.option("basePath", base).parquet(path) if base else spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def load_raw_documents(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a JSON-lines export keeping each document's text in ``doc`` next to its typed fields.

    Use it where a field's absence must be told apart from an explicit null
    (see ``functions.field_present``).
    """
    raw = spark.read.text(folder).withColumnRenamed("value", "doc").where(F.length(F.trim("doc")) > 0)
    parsed = F.from_json("doc", schemas.ALL_TABLES[name], {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    return raw.select("doc", parsed.alias("_d")).select("doc", "_d.*")


@dataclass
class Tables:
    """Lazy handles on the tables under one location."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.location, name, self.fmt)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def tables(spark: SparkSession, location: str, fmt: str = "parquet") -> Tables:
    """Handles on all tables under ``location``; each is read on first use."""
    return Tables(spark, location, fmt)
