"""Result shaping for charts: series, category shares, pivots, hierarchy totals, flattening, type coercion.

A dashboard reshapes every answer before drawing it.  Here each reshaping is
a DataFrame operator, so the chart's data is computed by Spark next to the
query instead of in one process after collecting it.

Columns are given by name.  The names that ``flatten`` makes have dots in them,
and every operator here takes them as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _column(name: str) -> Column:
    """The top-level column called ``name``, dots and all."""
    return F.col(_quoted(name))


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Turn nested struct fields into top-level columns named by their path; arrays stay whole."""
    cols = []

    def walk(prefix: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            ref = _column(prefix[0])
            for part in prefix[1:]:
                ref = ref.getField(part)
            cols.append(ref.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType)
    return df.select(*cols)


# A date, alone or with a time of day, and an offset if any.
ISO_TIMESTAMP = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?)?\s*$"


def coerce_timestamps(df: DataFrame, columns: list[str] | None = None, fmt: str | None = None) -> DataFrame:
    """Turn text columns into timestamps when every non-null value parses; leave the others unchanged.

    One aggregate counts each candidate column's values and those that parse
    (``try_to_timestamp`` gives null instead of raising), then one ``select``
    converts the columns where all do.  ``fmt`` is a datetime
    pattern; by default only ISO-8601 dates and times are accepted.  Columns
    without any value stay text.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    candidates = [c for c in (columns or text_cols) if c in text_cols]
    if not candidates:
        return df

    def parse(c: str):
        if fmt:
            return F.try_to_timestamp(_column(c), F.lit(fmt))
        return F.when(_column(c).rlike(ISO_TIMESTAMP), F.try_to_timestamp(_column(c)))

    counts = df.agg(*[F.struct(F.count(_column(c)).alias("values"), F.count(parse(c)).alias("parsed")).alias(c)
                      for c in candidates]).first()
    convert = {c for c in candidates if counts[c].parsed == counts[c].values > 0}
    return df.select(*[parse(c).alias(c) if c in convert else _column(c) for c in df.columns])


def line_series(df: DataFrame, x: str, y: str, series: str | None = None) -> DataFrame:
    """Ordered x/y points of a line chart, one line per ``series`` value when given."""
    cols = [_column(name) for name in ([series] if series else []) + [x, y]]
    return df.select(*cols).orderBy(*cols[:-1])


def bar_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Bar heights per category: repeated categories stack (sum)."""
    return df.groupBy(_column(x)).agg(F.sum(_column(y)).alias(y))


def category_share(df: DataFrame, names: str, values: str) -> DataFrame:
    """Pie data: total and share of the grand total per label.

    The grand total is a scalar subquery (one value computed first and
    inlined), so there is no join and no single-partition window.
    """
    per = bar_series(df, names, values)
    total = per.agg(F.sum(_column(values))).scalar()
    return per.select(_column(names), _column(values), F.try_divide(_column(values), total).alias("share"))


def mean_pivot(df: DataFrame, rows: str, cols: str, values: str, col_values: list | None = None) -> DataFrame:
    """Heatmap matrix of means: one row per ``rows`` label, one column per ``cols`` label.

    Null keys and values are dropped first; rows and columns that end up all
    null are dropped; labels are sorted.  Pass ``col_values`` to skip the job
    that discovers the column labels.
    """
    clean = df.where(_column(rows).isNotNull() & _column(cols).isNotNull() & _column(values).isNotNull())
    labels = sorted(col_values) if col_values is not None else None
    wide = clean.groupBy(_column(rows)).pivot(_quoted(cols), labels).agg(F.avg(_column(values)))
    value_cols = [c for c in wide.columns if c != rows]
    if not value_cols:
        return wide
    non_empty = wide.agg(*[F.count(_column(c)).alias(c) for c in value_cols]).first()
    keep = [c for c in value_cols if non_empty[c] > 0]
    out = wide.select(_column(rows), *[_column(c) for c in keep])
    if keep:
        out = out.where(F.coalesce(*[_column(c) for c in keep]).isNotNull())
    return out.orderBy(_column(rows))


def hierarchy_totals(df: DataFrame, path: list[str], values: str | None = None) -> DataFrame:
    """Treemap data: a total for every prefix of ``path``, without the grand total.

    ``level`` is the prefix length.  With no ``values`` column rows are counted.
    """
    measure = F.sum(_column(values)) if values else F.count(F.lit(1))
    keys = [_column(name) for name in path]
    rolled = df.rollup(*keys).agg(measure.alias("total"), F.grouping_id(*keys).alias("_gid"))
    n = len(path)
    level = F.lit(n) - F.bit_count(F.col("_gid"))
    return (rolled.where(F.col("_gid") != (1 << n) - 1)
            .select(level.cast("int").alias("level"), *keys, "total"))
