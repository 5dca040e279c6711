"""Result-shaping operators on small hand-built frames, odd rows included."""

import datetime as dt

from pulselake.operators import shaping


def test_coerce_leaves_a_column_with_one_bad_value(spark):
    df = spark.createDataFrame(
        [("2024-01-02 03:04:05", "2024-01-02", "x"), ("2024-02-03T00:00:00", "not a date", None),
         (None, None, "2024-01-01")], "a string, b string, c string")
    out = shaping.coerce_timestamps(df)
    types = dict(out.dtypes)
    assert types == {"a": "timestamp", "b": "string", "c": "string"}
    assert out.collect()[0].a == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_coerce_with_format(spark):
    df = spark.createDataFrame([("02/01/2024",), ("31/12/2023",)], "d string")
    assert dict(shaping.coerce_timestamps(df, fmt="dd/MM/yyyy").dtypes) == {"d": "timestamp"}
    assert dict(shaping.coerce_timestamps(df).dtypes) == {"d": "string"}


def test_flatten_nested_struct(spark):
    df = spark.createDataFrame([((dt.datetime(2024, 1, 1), "D1"), 3.5, [1, 2])],
                               "_id struct<day:timestamp, device_id:string>, avg double, xs array<int>")
    out = shaping.flatten(df)
    assert out.columns == ["_id.day", "_id.device_id", "avg", "xs"]
    assert out.collect()[0]["_id.device_id"] == "D1"


def test_mean_pivot_drops_null_keys_and_averages_repeats(spark):
    df = spark.createDataFrame(
        [("p1", "h1", 10.0), ("p1", "h1", 20.0), ("p1", "h2", 5.0), (None, "h1", 99.0), ("p2", None, 1.0),
         ("p3", "h3", None)], "p string, h string, v double")
    out = shaping.mean_pivot(df, "p", "h", "v")
    assert out.columns == ["p", "h1", "h2"]
    assert [tuple(r) for r in out.collect()] == [("p1", 15.0, 5.0)]


def test_category_share_and_bars(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("a", 4)], "k string, n int")
    shares = {r.k: (r.n, r.share) for r in shaping.category_share(df, "k", "n").collect()}
    assert shares == {"a": (5, 0.625), "b": (3, 0.375)}
    assert {r.k: r.n for r in shaping.bar_series(df, "k", "n").collect()} == {"a": 5, "b": 3}


def test_hierarchy_totals_has_every_prefix_and_no_grand_total(spark):
    df = spark.createDataFrame([("H1", "S1", "D1"), ("H1", "S1", "D2"), ("H1", "S2", "D3"), ("H2", "S1", "D4")],
                               "h string, s string, d string")
    rows = {(r.level, r.h, r.s, r.d): r.total for r in shaping.hierarchy_totals(df, ["h", "s", "d"]).collect()}
    assert rows[(1, "H1", None, None)] == 3
    assert rows[(2, "H1", "S1", None)] == 2
    assert rows[(3, "H2", "S1", "D4")] == 1
    assert len(rows) == 2 + 3 + 4


def test_line_series_orders_by_series_then_x(spark):
    df = spark.createDataFrame([("d2", 2, 1.0), ("d1", 3, 2.0), ("d1", 1, 3.0)], "dev string, x int, y double")
    assert [tuple(r) for r in shaping.line_series(df, "x", "y", "dev").collect()] == [
        ("d1", 1, 3.0), ("d1", 3, 2.0), ("d2", 2, 1.0)]


def test_coerce_timestamps_leaves_empty_columns_and_other_forms_as_text(spark):
    rows = [("2024", "12:30", None, "2026-03-02T10:00:00Z", "2026-03-02"), ("123456", None, None, "2026-03-02 11:00:00.5", None)]
    df = spark.createDataFrame(rows, "year string, clock string, nothing string, moment string, day string")
    kinds = dict(shaping.coerce_timestamps(df).dtypes)
    assert kinds == {"year": "string", "clock": "string", "nothing": "string", "moment": "timestamp", "day": "timestamp"}
    assert set(dict(shaping.coerce_timestamps(df.limit(0)).dtypes).values()) == {"string"}


def test_mean_pivot_with_one_column(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 3.0), ("b", "x", None)], "r string, c string, v double")
    assert [tuple(row) for row in shaping.mean_pivot(df, "r", "c", "v").collect()] == [("a", 2.0)]


def test_nested_results_become_chart_points(spark):
    """As a document store answers: the group key nested, times as text."""
    rows = [(("2026-03-02T00:00:00Z", "D2"), 80.0), (("2026-03-03T00:00:00Z", "D1"), 60.0), (("2026-03-02T00:00:00Z", "D1"), 70.0),
            (("2026-03-02T00:00:00Z", None), None)]
    flat = shaping.coerce_timestamps(shaping.flatten(spark.createDataFrame(rows, "_id struct<day:string, device_id:string>, avg double")))
    assert flat.dtypes == [("_id.day", "timestamp"), ("_id.device_id", "string"), ("avg", "double")]
    day = dt.datetime(2026, 3, 2)
    line = shaping.line_series(flat.where("avg IS NOT NULL"), "_id.day", "avg", "_id.device_id")
    assert [tuple(row) for row in line.collect()] == [("D1", day, 70.0), ("D1", day + dt.timedelta(1), 60.0), ("D2", day, 80.0)]
    bars = {row["_id.device_id"]: row.avg for row in shaping.bar_series(flat, "_id.device_id", "avg").collect()}
    assert bars == {"D1": 130.0, "D2": 80.0, None: None}
    shares = shaping.category_share(flat, "_id.device_id", "avg").where("avg > 100").first()
    assert (shares["_id.device_id"], round(shares.share, 6)) == ("D1", round(130 / 210, 6))
    matrix = shaping.mean_pivot(flat, "_id.device_id", "_id.day", "avg")
    assert matrix.columns[0] == "_id.device_id" and [tuple(row) for row in matrix.collect()] == [("D1", 70.0, 60.0), ("D2", 80.0, None)]
    totals = {tuple(row) for row in shaping.hierarchy_totals(flat, ["_id.day", "_id.device_id"], "avg").where("total > 100").collect()}
    assert totals == {(1, day, None, 150.0)}
