"""Building blocks shared by the streaming jobs.

Every live job follows one pattern, chosen so that a restart or a replayed
micro-batch can never lose or double-count a document:

1. The export folder is read with ``readStream`` as a stream of new files;
   Spark's checkpoint records which files were processed.
2. ``foreachBatch`` stores the batch's documents in an *accepted documents*
   table, partitioned by UTC date, appending only ``_id`` values not stored
   yet (the same anti-join as batch ingestion).  Replaying a batch appends
   nothing new.
3. Derived results are recomputed from the accepted documents for the
   partitions the batch touched, and those partitions are replaced with
   dynamic partition overwrite.  Recomputing is idempotent, so a batch that
   failed half-way is simply done again.

State therefore lives in tables on shared storage, not in executor memory, and
its size per batch is bounded by the partitions a batch touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.functions import one_per_id, utc_date
from pulselake.session import checkpoint_dir, output_root
from pulselake.sources.ingest import location_key, not_stored
from pulselake.sources.tables import read_if_exists


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (rather than a folder), on any Hadoop-compatible store."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile()


def document_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Read the files of a document export folder as a stream, with the declared schema.

    A single file is streamed as its folder filtered to that file name, since
    the file source watches folders.
    """
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, source):
        folder, _, file_name = source.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(source)


def stream_folder(spark: SparkSession, source: str, job: str, folder: str | None = None) -> str:
    """Stable home of a streaming job's tables and checkpoint, derived from its source location."""
    return (folder or f"{output_root(spark)}/streams/{location_key(source)}/{job}").rstrip("/")


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
                        continuous: bool = False, trigger_seconds: int = 60):
    """Run ``on_batch`` over the stream.

    By default processes everything available and stops (a catch-up run a
    scheduler repeats); with ``continuous`` the query keeps running with a
    processing-time trigger and is returned to the caller.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def accept_documents(spark: SparkSession, batch: DataFrame, path: str, partition_col: str,
                     partition_value=None) -> DataFrame:
    """Store the batch's documents not stored yet (one per ``_id``); return the batch's documents, deduplicated.

    The table is partitioned by ``partition_col`` (by default the UTC date of
    ``timestamp``).  The returned frame is checkpointed, so later steps of the
    batch read it once and do not re-read the stream's files.
    """
    value = utc_date("timestamp") if partition_value is None else partition_value
    docs = one_per_id(batch).withColumn(partition_col, value).checkpoint()
    fresh = not_stored(docs, read_if_exists(spark, path), partition_col)
    fresh.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    return docs


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` that ``rows`` covers with ``rows``.

    ``rows`` is checkpointed first: it is usually computed from the table it
    replaces, and the write must not read files it is overwriting.
    """
    frozen = rows.checkpoint()
    (frozen.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_partitions(spark: SparkSession, path: str, partition_col: str, values: list) -> DataFrame | None:
    """The rows of the given partitions of a stored table (pruned at planning), or None if it does not exist."""
    stored = read_if_exists(spark, path)
    if stored is None:
        return None
    return stored.where(F.col(partition_col).isin(values))


def prepare(spark: SparkSession) -> None:
    checkpoint_dir(spark)
