"""Parse schemaless revenue records stored as lists of field names and values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, count_if, expr, get, isnull, transform

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import day_of
from shortfall.functions.money import money_sum
from shortfall.functions.parsing import parse_amount, parse_timestamp, trimmed
from shortfall.functions.text import upper_case


def parse_records(records: DataFrame) -> DataFrame:
    """Parse `raw_fields` into typed columns, keeping the raw data.

    Unparseable amounts default to 0. A record is accepted only if it has a branch and a timestamp.
    """

    def extract_field(name: str) -> Column:
        first_index = array_position("names", name).cast("int") - 1
        return trimmed(get("raw_fields.field_value", first_index)).alias(name.lower())

    with_names = records.withColumn(
        "names",
        transform("raw_fields.field_name", lambda name: upper_case(trimmed(name))),
    )
    extracted = with_names.select(
        "record_id",
        extract_field("BRANCH_ID"),
        extract_field("TS"),
        extract_field("AMOUNT"),
        "raw_fields",
    )
    typed = extracted.withColumns(
        {
            "branch_id": expr("nullif(branch_id, '')"),
            "ts": parse_timestamp("ts"),
            "amount": parse_amount("amount"),
        }
    )
    return typed.select(
        "record_id",
        "branch_id",
        "ts",
        or_default("amount").alias("amount"),
        isnull("amount").alias("amount_defaulted"),
        all_not_null("branch_id", "ts").alias("accepted"),
        "raw_fields",
    )


def compute_revenue_gate_from_records(parsed_records: DataFrame) -> DataFrame:
    """Compute the revenue gate from parsed records: each day's revenue and whether it is positive."""
    # Filter out rejected records after aggregating, so Spark does not parse every record again for the filter.
    branch_totals = (
        parsed_records.groupBy(day_of().alias("report_day"), "branch_id")
        .agg(
            count_if("accepted").alias("record_count"),
            count_if("amount_defaulted").alias("defaulted_count"),
            money_sum("amount").alias("revenue"),
        )
        .filter("record_count > 0")
    )
    daily_totals = branch_totals.groupBy("report_day").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("defaulted_count").alias("defaulted_count"),
        money_sum("revenue").alias("revenue"),
    )
    return daily_totals.withColumn("had_revenue", expr("revenue > 0"))
