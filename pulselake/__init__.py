"""pulselake: wearable health monitoring analytics on Spark DataFrames.

The library answers patient, caregiver, doctor and technician questions over
clinical tables (users, doctors, devices, health records, caregiver mappings,
notifications, device status logs) and two sensor time series (readings and
device status documents).  Every analysis is a function from DataFrames to a
lazy DataFrame built from Spark's own operators, so Catalyst prunes columns,
pushes filters to the Parquet scan and picks the join strategy.

Layout:

* ``functions``  - column expressions: time windows, UTC flooring, ID formats.
* ``sources``    - typed table loaders, idempotent ingestion, store overview.
* ``operators``  - the analyses, grouped by subject.
* ``plans``      - runnable jobs ``job(spark, path, **params)`` over a folder
                   of tables, plus the per-role batch runner.
* ``streaming``  - Structured Streaming versions of the live analyses.
"""

from pulselake.session import DEFAULT_NOW, build_session

__all__ = ["DEFAULT_NOW", "build_session"]
