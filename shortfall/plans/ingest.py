"""Ingestion jobs: source validation, extract parsing, fact landing and incremental upserts of totals."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from shortfall.functions.dates import day_of, timestamp_ntz_literal
from shortfall.functions.money import line_value, money_sum
from shortfall.incremental.daily_totals import DailyTotals
from shortfall.incremental.product_totals import ProductMonthTotals
from shortfall.operators import extracts, quality
from shortfall.session import run_concurrently
from shortfall.sources import storage
from shortfall.sources.claims import claimed
from shortfall.sources.landed import add_missing, land_days
from shortfall.sources.partitioned import PartitionedTable, collect_distinct_values
from shortfall.sources.schemas import DAY_PARTITION, DETAIL_MASTER_TABLES, FACT_TABLES
from shortfall.sources.statements import run_statement
from shortfall.sources.tables import read_table, read_tables

# The `loaded_at` dates on which the second and third deliveries start.
DELIVERY_START_DATES = (date(2024, 2, 1), date(2024, 3, 15))
# Delivery IDs in notification order. Notifications may be duplicated.
ANNOUNCED_DELIVERIES = (1, 2, 2, 3)

CUTS_BY_BRANCH_SQL = """
    SELECT branch_id,
           count(*) AS cut_rows,
           count(DISTINCT order_id) AS order_count,
           CAST(round(coalesce(sum(qty * unit_price), 0), 2) AS decimal(18,2)) AS cut_value
    FROM cuts
    WHERE ts >= :start_ts AND ts <= :end_ts
    GROUP BY branch_id
"""
STATEMENT_PERIOD_PARAMS = MappingProxyType(
    {"start_ts": datetime(2024, 2, 1), "end_ts": datetime(2024, 2, 29, 23, 59, 59)}
)


def source_validation(
    spark: SparkSession,
    source: str,
    names: Sequence[str] = (*FACT_TABLES, *DETAIL_MASTER_TABLES),
) -> DataFrame:
    """Validate the source tables against their declared schemas, and profile every column."""
    return quality.profile_columns(
        {name: read_table(spark, source, name).drop(DAY_PARTITION) for name in names}
    )


def bound_query(
    spark: SparkSession,
    source: str,
    statement: str = CUTS_BY_BRANCH_SQL,
    values: Mapping[str, object] = STATEMENT_PERIOD_PARAMS,
) -> DataFrame:
    """Run a parameterized SQL query over the source tables, binding its `:name` parameters to `values`."""
    return run_statement(spark, source, statement, values)


def extract_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse schemaless revenue records into typed rows, and quarantine invalid ones with their raw fields.

    Only records whose `record_id` is not yet stored are appended. Returns the typed columns of both tables.
    """
    output_dir = storage.resolve_output_folder(spark, output)
    parsed = extracts.parse_records(read_table(spark, source, "revenue_extract"))
    parsed = storage.checkpoint(
        parsed.withColumn("raw_fields", expr("IF(accepted, NULL, raw_fields)"))
    )
    records_by_path = {
        f"{output_dir}/revenue_records": parsed.filter("accepted").drop("raw_fields"),
        f"{output_dir}/quarantine/revenue_extract": parsed.filter("NOT accepted"),
    }

    def append_new_records(path: str) -> DataFrame:
        records = records_by_path[path]
        reader = spark.read.schema(records_by_path[path].schema)
        if storage.exists(spark, path):
            records = records.join(reader.parquet(path), "record_id", "left_anti")
        records.write.mode("append").parquet(path)
        return reader.parquet(path).drop("raw_fields")

    with claimed(spark, output_dir):
        accepted, quarantined = run_concurrently(
            spark, append_new_records, records_by_path
        )
    return accepted.union(quarantined)


def extract_revenue_gate(spark: SparkSession, source: str) -> DataFrame:
    """Determine which days had revenue in the schemaless records, treating unparseable amounts as zero."""
    return extracts.compute_revenue_gate_from_records(
        extracts.parse_records(read_table(spark, source, "revenue_extract"))
    )


def fact_landing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load both fact tables partitioned by business day, quarantining rows without a timestamp or branch.

    Every day present in the source must be complete. The load is idempotent: only rows missing from the landed and
    quarantine tables are appended, so streaming readers count each row once. The indicator streams also pick up rows
    updated or deleted in the source. Reports that read the landed tables scan only the partitions in their period.

    Returns the stored row count and total value by table, outcome and day.
    """
    output_dir = storage.resolve_output_folder(spark, output)
    facts = dict(zip(FACT_TABLES, read_tables(spark, source, *FACT_TABLES)))
    value_exprs = {"cuts": line_value(), "invoice_lines": col("amount")}

    def land_table(name: str) -> DataFrame:
        df = facts[name].withColumns(
            {"outcome": quality.landing_status(), DAY_PARTITION: day_of()}
        )
        landed_table = PartitionedTable(spark, f"{output_dir}/{name}", DAY_PARTITION)
        quarantine_path = f"{output_dir}/quarantine/{name}"
        accepted = df.filter("outcome = 'landed'").drop("outcome")
        days = collect_distinct_values(accepted, DAY_PARTITION)
        land_days(accepted, landed_table.path, days)
        add_missing(df.filter("outcome != 'landed'"), quarantine_path)

        stored = landed_table.read(accepted.schema, days).withColumn(
            "outcome", lit("landed")
        )
        return (
            stored.unionByName(spark.read.schema(df.schema).parquet(quarantine_path))
            .groupBy(lit(name).alias("table_name"), "outcome", DAY_PARTITION)
            .agg(
                count("*").alias("row_count"),
                money_sum(value_exprs[name]).alias("total_value"),
            )
        )

    with claimed(spark, output_dir):
        cut_stats, invoice_line_stats = run_concurrently(spark, land_table, FACT_TABLES)
    return cut_stats.union(invoice_line_stats)


def daily_totals_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: Sequence[int] = ANNOUNCED_DELIVERIES,
    starts: Sequence[date] = DELIVERY_START_DATES,
) -> DataFrame:
    """Upsert each delivery exactly once into the daily branch totals table, and return the table."""
    facts = read_tables(spark, source, *FACT_TABLES)
    totals = DailyTotals(
        spark, f"{storage.resolve_output_folder(spark, output)}/daily_totals"
    )
    with claimed(spark, totals.store.folder):
        for delivery in deliveries:
            totals.merge(
                delivery, *(_filter_by_delivery(df, delivery, starts) for df in facts)
            )
    return totals.read()


def product_month_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: Sequence[int] = ANNOUNCED_DELIVERIES,
    starts: Sequence[date] = DELIVERY_START_DATES,
) -> DataFrame:
    """Upsert deliveries into the monthly product totals table, keeping distinct order counts exact, and return it."""
    cuts = read_table(spark, source, "cuts")
    totals = ProductMonthTotals(
        spark, f"{storage.resolve_output_folder(spark, output)}/product_month_totals"
    )
    with claimed(spark, totals.store.folder):
        for delivery in deliveries:
            totals.merge(delivery, _filter_by_delivery(cuts, delivery, starts))
    return totals.read()


def _filter_by_delivery(
    facts: DataFrame, delivery: int, starts: Sequence[date]
) -> DataFrame:
    """Filter facts to one delivery by `loaded_at`: 1 is before `starts[0]`, 2 is [`starts[0]`, `starts[1]`), and so on."""
    if not 1 <= delivery <= len(starts) + 1:
        raise ValueError(f"there is no delivery {delivery}")
    if delivery > 1:
        facts = facts.filter(
            col("loaded_at") >= timestamp_ntz_literal(starts[delivery - 2])
        )
    if delivery <= len(starts):
        facts = facts.filter(
            col("loaded_at") < timestamp_ntz_literal(starts[delivery - 1])
        )
    return facts
