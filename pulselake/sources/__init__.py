"""Table readers, idempotent ingestion into day-partitioned tables, and store overview."""

from pulselake.sources.tables import (Tables, load_collection, load_jdbc_table, load_raw_documents, load_table,
                                     table_path, tables)

__all__ = ["Tables", "load_collection", "load_jdbc_table", "load_raw_documents", "load_table", "table_path",
           "tables"]
