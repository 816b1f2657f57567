"""Schemas of the source tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID_TYPE = LongType()
_TEXT_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
_QUANTITY_TYPE = DecimalType(14, 3)
_PRICE_TYPE = DecimalType(14, 6)
_AMOUNT_TYPE = DecimalType(18, 6)


class SourceError(ValueError):
    """Raised when a source table is missing, or one of its columns is missing or has the wrong type."""


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    "cuts": _columns(
        branch_id=_TEXT_TYPE,
        product_id=_ID_TYPE,
        order_id=_ID_TYPE,
        ts=_TIMESTAMP_TYPE,
        qty=_QUANTITY_TYPE,
        unit_price=_PRICE_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "invoice_lines": _columns(
        branch_id=_TEXT_TYPE,
        ts=_TIMESTAMP_TYPE,
        amount=_AMOUNT_TYPE,
        order_id=_ID_TYPE,
        product_id=_ID_TYPE,
        loaded_at=_TIMESTAMP_TYPE,
    ),
    "products": _columns(product_id=_ID_TYPE, description=_TEXT_TYPE),
    "stock": _columns(
        branch_id=_TEXT_TYPE,
        product_id=_ID_TYPE,
        on_hand_qty=_QUANTITY_TYPE,
        blocked_qty=_QUANTITY_TYPE,
        indemnity_qty=_QUANTITY_TYPE,
    ),
    "order_headers": _columns(
        order_id=_ID_TYPE,
        branch_id=_TEXT_TYPE,
        order_status=_TEXT_TYPE,
        supervisor_id=_ID_TYPE,
        rep_id=_ID_TYPE,
    ),
    "supervisors": _columns(supervisor_id=_ID_TYPE, supervisor_name=_TEXT_TYPE),
    "reps": _columns(rep_id=_ID_TYPE, rep_name=_TEXT_TYPE),
    "availability": _columns(
        branch_id=_TEXT_TYPE,
        product_id=_ID_TYPE,
        stock_mode=_TEXT_TYPE,
        available_qty=_QUANTITY_TYPE,
    ),
    "branch_labels": _columns(branch_id=_TEXT_TYPE, branch_label=_TEXT_TYPE),
    "revenue_extract": _columns(
        record_id=_ID_TYPE,
        raw_fields=ArrayType(_columns(field_name=_TEXT_TYPE, field_value=_TEXT_TYPE)),
    ),
    "run_ledger": _columns(
        run_date=DateType(), closing_key=_TEXT_TYPE, handled_at=_TIMESTAMP_TYPE
    ),
    "report_periods": _columns(
        period_id=_ID_TYPE, start_ts=_TIMESTAMP_TYPE, end_ts=_TIMESTAMP_TYPE
    ),
    "branch_targets": _columns(
        branch_id=_TEXT_TYPE, valid_from=DateType(), target_pct=DecimalType(9, 6)
    ),
}

FACT_TABLES = ("cuts", "invoice_lines")
# Master data tables used to enrich the order detail lines.
DETAIL_MASTER_TABLES = ("products", "stock", "order_headers", "supervisors", "reps")
# Landed fact tables are partitioned by this date column, which enables partition pruning in reports.
DAY_PARTITION = "report_day"

# Signed row count of a change: positive for inserted copies of a row, negative for retracted ones.
COPIES = "copies_change"
# Change feed for both fact tables. Columns that a table lacks are null, as is `loaded_at` if it was not compared.
CHANGES_SCHEMA = _columns(
    table_name=_TEXT_TYPE,
    branch_id=_TEXT_TYPE,
    product_id=_ID_TYPE,
    order_id=_ID_TYPE,
    ts=_TIMESTAMP_TYPE,
    qty=_QUANTITY_TYPE,
    unit_price=_PRICE_TYPE,
    amount=_AMOUNT_TYPE,
    loaded_at=_TIMESTAMP_TYPE,
    copies_change=LongType(),
)
