"""Silent-device alarms after every batch, whatever order the documents are read in, against a plain scan."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulselake.streaming.silence import STREAM_SILENT_DEVICES_SQL, stream_silent_devices

from oracle import assert_same_rows

START = 1_772_323_200


def _plain_silences(documents):
    clock, found = max(second for second, _ in documents), set()
    for device in {device for _, device in documents if device is not None}:
        times = sorted(second for second, name in documents if name == device)
        for last, following in zip(times, [*times[1:], None]):
            if (clock if following is None else following) - last > 24 * 3600:
                found.add((device, last, last + 24 * 3600, following))
    return found


@pytest.mark.parametrize("in_order", [True, False])
def test_alarms_are_right_after_every_batch(spark, tmp_path, in_order):
    rng = random.Random(11)
    hours = [0, 1, 23, 24, 25, 30, 47, 48, 72, 73, 96, 150, 200, 201, 224, 225, 260]
    documents = [(START + 3600 * rng.choice(hours) + rng.choice((0, 0, 1)), rng.choice(["a", "b", "c", "d", None])) for _ in range(48)]
    documents.sort(key=(lambda d: d[0]) if in_order else (lambda d: rng.random()))
    os.makedirs(tmp_path / "source")
    for batch in range(6):
        part = documents[8 * batch:8 * batch + 8] + documents[:2]  # some are sent again
        table = pa.table({"_id": [f"{second:08x}{i:016x}" for i, (second, _) in enumerate(part)],
                          "timestamp": pa.array([dt.datetime(2000, 1, 1)] * len(part), pa.timestamp("us", "UTC")),
                          "device_id": pa.array([device for _, device in part], pa.string()),
                          "battery_level": pa.array([None] * len(part), pa.int32()), "network_status": pa.array([None] * len(part), pa.string())})
        pq.write_table(table, tmp_path / "source" / f"{batch}.parquet")
        rows = stream_silent_devices(spark, "", source=str(tmp_path / "source"), folder=str(tmp_path / "state")).selectExpr(
            "device_id", "unix_seconds(last_arrival)", "unix_seconds(alarm_time)", "unix_seconds(back_time)").collect()
        assert len(rows) == len(set(rows)) and {tuple(row) for row in rows} == _plain_silences(documents[:8 * batch + 8])


def test_alarms_equal_sql_over_a_whole_export(spark, data_root):
    for name in ("odd", "sf0.01"):
        location = os.path.join(data_root, name)
        assert_same_rows(stream_silent_devices(spark, location), location, STREAM_SILENT_DEVICES_SQL)
