"""Run user-supplied SQL reports against the source tables with named parameters."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shortfall.functions.dates import timestamp_ntz_literal
from shortfall.session import clone_session
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import SourceError, pin_source_version, read_table


def run_statement(
    spark: SparkSession, source: str, statement: str, params: Mapping[str, object]
) -> DataFrame:
    """Run `statement` with each `:name` marker bound to `params[name]`.

    Parameters are bound as literals, which prevents SQL injection. A naive datetime is bound as TIMESTAMP_NTZ.
    Referenced source tables are registered as temp views in a cloned session, so the caller's views are unaffected.
    """
    spark, source, read_errors = (
        clone_session(spark),
        pin_source_version(spark, source),
        {},
    )
    for name in SCHEMAS.keys() & set(re.findall(r"\w+", statement.lower())):
        try:
            read_table(spark, source, name).createOrReplaceTempView(name)
        except SourceError as source_error:
            # The match may be an alias or part of a comment, so defer the error until Spark fails to resolve the table.
            spark.catalog.dropTempView(name)
            read_errors[name] = source_error
    try:
        return spark.sql(
            statement,
            args={name: _to_bind_value(value) for name, value in params.items()},
        )
    except AnalysisException as error:
        details = error.getMessageParameters() or {}
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise ValueError(
                f"the statement needs a value for :{details['name']}"
            ) from None
        raise read_errors.get(details.get("relationName", "").strip("`").lower(), error)


def _to_bind_value(value: object) -> object:
    return (
        timestamp_ntz_literal(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )
