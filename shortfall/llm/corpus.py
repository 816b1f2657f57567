"""Spark helpers shared by the operators: document keys, partition sizing and intermediate results."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortfall.llm.arrays import iter_bounded_batches
from shortfall.operators import skew

MAX_ID = 2**63 - 1
# Maximum bytes of text assigned to one task in a shuffle.
TASK_BYTES = 128 << 20

Record = TypeVar("Record", bound=tuple)
Built = TypeVar("Built")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def id_sort_key() -> Column:
    """Return a sort key for `doc_id` that orders nulls last."""
    return coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))


def doc_key() -> Column:
    """Return a key that identifies and orders documents even when ids are null or duplicated."""
    return struct(
        id_sort_key().alias("id_rank"), xxhash64(text_or_empty()).alias("text_hash")
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def estimate_block_count(docs: DataFrame, block_bytes: int) -> int:
    """Estimate how many blocks to hash the documents into so that each holds about `block_bytes`."""
    row_bytes = octet_length(text_or_empty()).cast("bigint") + 32
    return (docs.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1


def estimate_task_count(df: DataFrame, num_work_items: int, total_bytes: int) -> int:
    """Return the session's shuffle partition count, increased for large inputs and capped at `num_work_items`."""
    return min(
        num_work_items,
        max(skew.get_shuffle_partitions(df), total_bytes // TASK_BYTES + 1),
    )


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files, which would otherwise accumulate across steps."""
    df = df.select("*")
    checkpointed = skew.compact_checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table for joining to a wide one, and broadcast it if its row count is small.

    Otherwise both sides of the join are reshuffled, which lets Spark split skewed partitions.
    """
    checkpointed = checkpoint_and_free_shuffle(df)
    return skew.broadcast_if_small(checkpointed, checkpointed.count())


class SkewAwareLookup:
    """A checkpointed lookup table for joins in which the probe side may have heavily skewed keys."""

    def __init__(self, df: DataFrame):
        self.rows = checkpoint_and_free_shuffle(df)
        self.count = self.rows.count()

    def joined_to(
        self, probe_df: DataFrame, keys: list[str], how: str = "left", **renames: str
    ) -> DataFrame:
        """Join to `probe_df` with a broadcast join if the table is small, otherwise by salting hot keys."""
        lookup_df = self.rows.withColumnsRenamed(renames)
        if self.count <= skew.BROADCAST_ROWS:
            return probe_df.join(broadcast(lookup_df), keys, how)
        return skew.skew_join(probe_df, lookup_df, keys, how)


def exclude_by_doc_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_keys` on `doc_key`, preserving all columns of `docs`."""
    keyed_docs = docs.select(struct("*").alias("row"), doc_key().alias("doc_key"))
    return keyed_docs.join(
        prepare_lookup_table(excluded_keys.select("doc_key").distinct()),
        "doc_key",
        "left_anti",
    ).select("row.*")


def broadcast_record(df: DataFrame, record: Record) -> Callable[[], Record]:
    """Broadcast a named tuple of bounded size in `df`'s session and return a getter for tasks to call.

    Only the fields are broadcast. The class is pickled with the task closure because executors may not be able to import it.
    """
    fields_bc = df.sparkSession.sparkContext.broadcast(tuple(record))
    record_type = type(record)
    return lambda: record_type(*fields_bc.value)


def cache_per_worker(
    df: DataFrame, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast `args`, which must be of bounded size, and return a getter that caches `factory(*args)` per worker."""
    cache_bc = df.sparkSession.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        # Workers reuse a broadcast value across tasks, so anything stored in it is cached too.
        if "built" not in cache_bc.value:
            cache_bc.value["built"] = factory(*cache_bc.value["arguments"])
        return cache_bc.value["built"]

    return get_or_create


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], list],
    ddl: str,
    payload: str = "text",
) -> DataFrame:
    """Apply `batch_fn` to Arrow batches bounded by the size of the `payload` column. It must return the `ddl` columns."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, payload):
            yield pa.record_batch(batch_fn(batch), schema=schema)

    return df.mapInArrow(map_partition, ddl)
