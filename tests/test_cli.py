"""The command-line runner writes a job's result where it is told."""

import os

from pulselake import cli


def test_cli_writes_job_result(spark, sf001, scratch):
    out = os.path.join(scratch, "cli-out")
    cli.main(["hypertensive_patients", sf001, "--param", "doctor_id=Doc001", "--output", out])
    stored = spark.read.parquet(out)
    assert stored.columns == ["user_name", "avg_systolic_bp"]
    assert stored.where("avg_systolic_bp <= 140").count() == 0
