"""Test helpers for building source tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from shortfall.jobs import Job, get_equivalent_sql
from shortfall.sources.schemas import SCHEMAS

DEFAULT_TIMESTAMP = "2024-03-19 12:00:00"


def make_cut(
    branch="1",
    product=1,
    order=100,
    ts=DEFAULT_TIMESTAMP,
    qty=1,
    price=1,
    loaded_at=None,
) -> tuple:
    return branch, product, order, ts, qty, price, loaded_at or ts or DEFAULT_TIMESTAMP


def make_invoice(
    branch="1", ts=DEFAULT_TIMESTAMP, amount=1000, order=100, product=1, loaded_at=None
) -> tuple:
    return branch, ts, amount, order, product, loaded_at or ts or DEFAULT_TIMESTAMP


def make_arrow_table(table_name: str, records: Sequence[tuple]) -> pa.Table:
    """Build a source table from tuples. Timestamps, dates and decimals may be given as strings."""

    def cast_value(value, data_type: pa.DataType):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    schema = to_arrow_schema(SCHEMAS[table_name])
    columns = [
        [cast_value(record[index], field.type) for record in records]
        for index, field in enumerate(schema)
    ]
    return pa.table(columns, schema=schema)


def make_dataframe(
    spark: SparkSession, table_name: str, records: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def append_parquet_file(
    source_dir: Path | str, table_name: str, records: Sequence[tuple]
) -> None:
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, records), table_dir / ".arriving")
    (table_dir / ".arriving").rename(final_path)


def write_source_tables(
    source_dir: Path, files: int = 1, **tables: Sequence[tuple]
) -> str:
    """Write all source tables, each split round-robin across `files` files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(files):
            append_parquet_file(source_dir, name, tables.get(name, [])[part::files])
    return str(source_dir)


def get_hadoop_only_uri(spark: SparkSession, directory: Path) -> str:
    """Return a ViewFS URI for the directory that only Hadoop can open, to simulate cluster storage."""
    mount_table = f"shared{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", directory.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, converting decimals, dates and timestamps to strings."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(str(v) if isinstance(v, (Decimal, date)) else v for v in row)
        for row in selected_df.collect()
    ]


def run_duckdb_query(source: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles have a tolerance of 1e-9."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} != {right}"


def assert_matches_sql(result_df: DataFrame, job: Job, source: str) -> None:
    assert_tables_equal(
        result_df.toArrow(), run_duckdb_query(source, get_equivalent_sql(job))
    )


def mark_exhaustive(*cases) -> list:
    """Apply the `exhaustive` marker to test cases, given as single values or tuples of values."""
    param_tuples = [case if isinstance(case, tuple) else (case,) for case in cases]
    return [
        pytest.param(*values, marks=pytest.mark.exhaustive) for values in param_tuples
    ]


def list_data_files(directory: Path) -> set[str]:
    """List data files recursively. Spark never reuses file names, so an unchanged set means nothing was rewritten."""
    return {str(path.relative_to(directory)) for path in directory.rglob("part-*")}


def read_partition_in_order(partition_dir: Path) -> pa.Table:
    """Read a partition's Parquet files in file name order, without Spark."""
    return pa.concat_tables(
        pq.ParquetFile(path).read() for path in sorted(partition_dir.glob("part-*"))
    )


def track_table_scans(
    tables: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], Callable[[str], float]]:
    """Return instrumented tables and a function giving a table's scan count (rows read divided by row count)."""
    accumulators = {
        name: df.sparkSession.sparkContext.accumulator(0) for name, df in tables.items()
    }

    def instrument(name: str) -> DataFrame:
        rows_read = accumulators[name]
        count_row_udf = udf(
            lambda: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()
        return tables[name].where(count_row_udf())

    return {name: instrument(name) for name in tables}, lambda name: accumulators[
        name
    ].value / tables[name].count()


@contextmanager
def stopping_at(owner: object, method: str, when=lambda *args: True):
    """Simulate a crash by patching `method` to raise if `when` matches, and assert the block fails with that error."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args):
            raise InterruptedError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _sorted_rows(table: pa.Table) -> Iterable[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records,
        key=lambda record: repr(
            [value for value in record if not isinstance(value, float)]
        ),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
