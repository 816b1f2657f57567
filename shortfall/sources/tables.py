"""Read source tables and validate them against their declared schemas.

A *source* is either a folder that holds each table as Parquet under `<name>.parquet` or `<name>`, or a database in
the session's catalog, specified as `catalog:<database>`. A folder may also hold versioned tables; see `versions`.
"""

from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shortfall.sources import storage
from shortfall.sources.schemas import DAY_PARTITION, FACT_TABLES, SCHEMAS, SourceError
from shortfall.sources.versions import open_version, parse_source_version

CATALOG_PREFIX = "catalog:"


def read_table(
    spark: SparkSession, source: str, name: str, **options: str
) -> DataFrame:
    """Read a source table with its declared columns. `options` are passed to the DataFrameReader."""
    return read_tables(spark, source, name, **options)[0]


def read_tables(
    spark: SparkSession, source: str, *names: str, **options: str
) -> list[DataFrame]:
    """Read several source tables. If the source is versioned, they are all read from the same version."""
    if str(source).startswith(CATALOG_PREFIX):
        reader = spark.read.options(**options)
        return [
            conform_to_schema(
                reader.table(_qualified_table_name(spark, source, name)), name
            )
            for name in names
        ]
    version = open_version(spark, source)

    def read(name: str) -> DataFrame:
        if name in version.tables:
            return version.read(name)
        return _read_parquet(
            spark, resolve_table_path(spark, source, name), name, options
        )

    return [conform_to_schema(read(name), name) for name in names]


def pin_source_version(spark: SparkSession, source: str) -> str:
    """Return `source` pinned to its current version, if it is versioned, so that later reads are consistent."""
    return (
        source
        if str(source).startswith(CATALOG_PREFIX)
        else open_version(spark, source).source
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default a file source skips files over a week older than the newest, but late files must still be processed.
    return reader.option("maxFileAge", "36500d")


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of the files added to it."""
    reader = create_file_stream_reader(spark, files_per_batch)
    if str(source).startswith(CATALOG_PREFIX):
        return conform_to_schema(
            reader.table(_qualified_table_name(spark, source, name)), name
        )
    path = resolve_table_path(spark, source, name)
    reader = reader.schema(_read_parquet(spark, path, name, {}).schema)
    if storage.get_file_version(spark, path):
        # A file source accepts only folders and globs, so match a single file with a glob.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    return conform_to_schema(reader.parquet(path), name)


def normalize_columns(df: DataFrame, convert_case=str.lower) -> DataFrame:
    """Strip whitespace from the column names and normalize their case."""
    names = [convert_case(name.strip()) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate `df` against the schema of table `name` and select its declared columns, plus a fact's day partition."""
    df = normalize_columns(df)
    actual_types = dict(df.dtypes)
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SourceError(f"table {name} has no column {field.name}")
        if df.columns.count(field.name) > 1:
            raise SourceError(f"table {name} has column {field.name} more than once")
        if actual_types[field.name] != expected_type:
            raise SourceError(
                f"table {name}: column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    output_columns = SCHEMAS[name].fieldNames()
    if name in FACT_TABLES and actual_types.get(DAY_PARTITION) == "date":
        output_columns.append(DAY_PARTITION)
    return df if output_columns == df.columns else df.select(*output_columns)


def _qualified_table_name(spark: SparkSession, source: str, name: str) -> str:
    qualified_name = f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
    if not spark.catalog.tableExists(qualified_name):
        raise SourceError(f"table {name} is not in {source}")
    return qualified_name


def resolve_table_path(spark: SparkSession, source: str, name: str) -> str:
    folder, _ = parse_source_version(source)
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        if storage.exists(spark, path):
            return path
    raise SourceError(f"table {name} is not in {source}")


def _read_parquet(
    spark: SparkSession, path: str, name: str, options: dict[str, str]
) -> DataFrame:
    reader = spark.read.options(**options)
    version = storage.get_file_version(spark, path)
    try:
        if version and not options:
            reader = reader.schema(_read_file_schema(spark, path, version))
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return reader.schema(SCHEMAS[name]).parquet(path)


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, version: tuple[int, int]
) -> StructType:
    """Return a Parquet file's schema, cached per file version because schema inference triggers a Spark job."""
    return spark.read.parquet(path).schema
