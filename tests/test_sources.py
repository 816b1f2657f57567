from datetime import date, datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shortfall.plans import ingest
from shortfall.sources import storage
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import SourceError, read_table
from shortfall.streaming.indicators import stream_month_to_date
from tests.support import make_arrow_table, list_data_files, rows

PRODUCTS = make_arrow_table("products", [(1, "alpha")])
MONTHLY_SCHEMA = "month string, value int"


def test_column_matching_ignores_case_and_surrounding_whitespace(spark, tmp_path):
    table = PRODUCTS.append_column("Extra", pa.array([0])).rename_columns(
        [" PRODUCT_ID", "Description ", "Extra"]
    )
    pq.write_table(table, tmp_path / "products.parquet")
    assert [
        row.asDict() for row in read_table(spark, tmp_path, "products").collect()
    ] == PRODUCTS.to_pylist()


@pytest.mark.parametrize(
    "table, message",
    [
        (PRODUCTS.drop(["description"]), "products has no column description"),
        (
            PRODUCTS.set_column(0, "product_id", pa.array(["1"])),
            "products: column product_id is string, expected",
        ),
        (
            PRODUCTS.append_column("description ", pa.array(["b"])),
            "products has column description more than once",
        ),
    ],
)
def test_schema_is_revalidated_when_file_is_replaced(spark, tmp_path, table, message):
    pq.write_table(PRODUCTS, tmp_path / "products.parquet")
    read_table(spark, tmp_path, "products")
    pq.write_table(table, tmp_path / "products.parquet")
    with pytest.raises(SourceError, match=message):
        read_table(spark, tmp_path, "products")


def test_empty_folder_reads_as_empty_table_and_missing_folder_raises(spark, tmp_path):
    (tmp_path / "cuts").mkdir()
    assert read_table(spark, tmp_path, "cuts").schema == SCHEMAS["cuts"]
    with pytest.raises(SourceError, match="table stock is not in"):
        read_table(spark, tmp_path, "stock")


def test_output_defaults_to_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.resolve_output_folder(
        spark, None
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    cluster_session = Mock(
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


# Synthetic SQL injection payloads.
@pytest.mark.parametrize(
    "value", ["1' OR '1'='1", "1\\' OR true --", ":branch", "${spark.app.name}"]
)
def test_bound_parameter_is_treated_as_literal(spark, small, value):
    statement = (
        "SELECT :branch AS given, count(*) AS n FROM cuts WHERE branch_id = :branch"
    )
    assert rows(ingest.bound_query(spark, small, statement, {"branch": value})) == [
        (value, 0)
    ]


def test_bound_timestamp_is_timezone_naive(spark, small):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    result = ingest.bound_query(spark, small, "SELECT :at", {"at": dst_gap_ts})
    assert result.first()[0] == dst_gap_ts


def test_query_reads_caller_temp_views_without_modifying_them(spark, small):
    session = spark.newSession()
    session.range(3).createTempView("stock")
    session.range(2).createTempView("own")
    statement = "SELECT count(*) AS stock, (SELECT count(*) FROM own) FROM cuts"
    assert rows(ingest.bound_query(session, small, statement)) == [(10, 2)]
    assert session.table("stock").count() == 3 and not session.catalog.tableExists(
        "cuts"
    )


def test_query_reports_missing_parameter_or_table(spark, small, tmp_path):
    with pytest.raises(ValueError, match="needs a value for :end_ts"):
        ingest.bound_query(spark, small, values={"start_ts": datetime(2024, 1, 1)})
    with pytest.raises(SourceError, match="table cuts is not in"):
        ingest.bound_query(spark, tmp_path)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.text(" \t\r\n\"\\,;#'\x00\ufeffNaé📦", max_size=6),
        min_size=150,
        max_size=150,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    records = [
        (text, index, text, "2024-03")
        for index, text in enumerate([None, "", "null", "x" * 20_000, *texts])
    ]
    input_df = spark.createDataFrame(
        records, "head string, number int, tail string, month string"
    )
    table = PartitionedTable(spark, str(tmp_path_factory.mktemp("csv")), "month", "csv")
    table.replace(input_df)
    assert (
        sorted(rows(table.read(input_df.schema)), key=lambda record: record[1])
        == records
    )


def test_synchronize_rewrites_only_changed_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "month")
    table.synchronize(
        spark.createDataFrame(
            [("a", 1), ("b", None), ("c", 3), ("d", None)], MONTHLY_SCHEMA
        )
    )
    unchanged_files = list_data_files(tmp_path / "month=d")
    expected = [("a", 2), ("b", None), ("b", None), ("d", None), ("e", 5)]
    assert table.synchronize(spark.createDataFrame(expected, MONTHLY_SCHEMA)) == [
        "a",
        "b",
        "c",
        "e",
    ]
    assert sorted(rows(table.read(MONTHLY_SCHEMA)), key=repr) == expected
    assert list_data_files(tmp_path / "month=d") == unchanged_files
