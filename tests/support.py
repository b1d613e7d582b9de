"""Test helpers for building small tables and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from voyagemart.runtime.scratch import Scratch
from voyagemart.schema import Table
from voyagemart.sources.inputs import INPUT_TABLES
from voyagemart.sources.store import PendingVersion

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
}

# Spread small inputs across many tasks to simulate a large table.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_arrow_table(columns, rows):
    """Build an Arrow table from tuples or dicts. Missing keys become nulls; dates and decimals may be strings."""
    rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]

    def build_column(name, data_type):
        arrow_type = _ARROW_TYPES.get(data_type) or pa.decimal128(
            *map(int, data_type.removeprefix("decimal(")[:-1].split(","))
        )
        return pa.array(
            [None if row.get(name) is None else str(row[name]) for row in rows],
            pa.string(),
        ).cast(arrow_type)

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in columns.items()}
    )


def create_df(spark, schema, rows):
    """Create a DataFrame whose schema is a ``Table`` or a DDL string such as ``'id bigint, name string'``."""
    columns = (
        schema.columns
        if isinstance(schema, Table)
        else dict(field.split() for field in schema.split(", "))
    )
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_inputs(data_dir, tables):
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(table.columns, tables.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def open_duckdb(data_dir):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def to_multiset(rows):
    """Return rows as a multiset for order-independent comparison, rounding floats to ten significant digits."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, nulls first, with dates and decimals converted to strings."""
    collected_rows = df.selectExpr(*(columns or ["*"])).collect()
    passthrough_types = (str, int, float, list, type(None))
    rows = [
        tuple(
            value if isinstance(value, passthrough_types) else str(value)
            for value in row
        )
        for row in collected_rows
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def plan_of(df):
    """Return the physical plan as a string. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df):
    """Execute the DataFrame and return the row count of each shuffle stage in its final plan."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        float(row_count)
        for row_count in re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", plan)
    ]


def spy_on_writes(monkeypatch, inspect_fn):
    """Return a list that records the result of ``inspect_fn`` for each DataFrame a load stages or writes."""
    results = []
    original_keep = Scratch.keep
    original_write = PendingVersion._write

    def record_write(df):
        results.append(inspect_fn(df))
        return df

    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, rows, name=None: original_keep(self, record_write(rows), name),
    )
    monkeypatch.setattr(
        PendingVersion,
        "_write",
        lambda self, table, rows: original_write(self, table, record_write(rows)),
    )
    return results
