"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinfold.sources.schemas import INPUT_SCHEMAS
from pinfold.statements import build_statement


def june_timestamp(day=1, **offset):
    """Return midnight UTC on the given day of June 2025, plus an optional offset."""
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(days=day - 1, **offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, schema, rows):
    """Create a DataFrame from rows. `schema` is an input table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema), rows)
    )


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def records(table):
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(table, *columns):
    """Return the rows as a multiset of tuples. A list of tuples is counted without normalization."""
    if isinstance(table, list):
        return Counter(table)
    return Counter(
        tuple(_to_comparable(row[column]) for column in columns or row)
        for row in records(table)
    )


def query(folder, sql):
    """Run SQL in DuckDB over a folder of input tables."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(folder, name):
    """Run the named reference SQL statement over a folder of input tables."""
    return query(folder, build_statement(name))


def evaluate_expression(spark, expression, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    input_df = frame(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = records(
        input_df.select("place", expression(input_df["value"]).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["place"])]
