"""Exact deduplication using only built-in Spark SQL functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Rows are first counted by a 128-bit hash,
which avoids shuffling text. Rows with the same hash are then grouped by their bytes, so a hash collision cannot merge
different texts. Each group keeps the text with the most code points, breaking ties by smallest id.

Null, empty and blank texts all count as equal. Rows with the same id and text are duplicates too, and only one is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    length,
    lit,
    md5,
    min_by,
    pmod,
    posexplode,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shortfall.llm.corpus import id_sort_key, prepare_lookup_table, text_or_empty
from shortfall.llm.words import WHITESPACE

# Duplicate groups are salted into buckets of about this many rows.
PART_ROWS = 50_000


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (computed without whitespace) for every row."""
    hashed_docs = _with_content_hash(docs, col("doc_id").cast("bigint").alias("doc_id"))
    duplicate_hashes = _find_duplicate_hashes(hashed_docs)
    digest = sha2("content", 256).alias("text_sha256")
    unique_docs = hashed_docs.join(duplicate_hashes, "hash", "left_anti").select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
        lit(True).alias("kept"),
        digest,
    )

    # With partial aggregation, each task shuffles a group's text once per bucket, along with the ids it collected.
    salt = pmod(xxhash64("rank"), ceil(col("count") / PART_ROWS))
    members = sort_array(collect_list(struct("rank", "doc_id")))
    buckets = (
        hashed_docs.join(duplicate_hashes, "hash")
        .groupBy("hash", "content", salt)
        .agg(members.alias("members"))
    )
    group_window = Window.partitionBy("hash", "content")
    buckets_with_stats = buckets.select(
        "members",
        F.min(col("members")[0]).over(group_window).alias("best"),
        F.sum(size("members")).over(group_window).alias("group_size"),
        digest,
    )
    duplicate_docs = (
        buckets_with_stats.repartition(col("members")[0])
        .select(
            "best",
            "group_size",
            "text_sha256",
            posexplode("members").alias("place", "member"),
        )
        .select(
            "member.doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            ((col("place") == 0) & (col("member.rank") == col("best.rank"))).alias(
                "kept"
            ),
            "text_sha256",
        )
    )
    return unique_docs.unionByName(duplicate_docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    hashed_docs = _with_content_hash(docs, struct("*").alias("row"))
    duplicate_hashes = _find_duplicate_hashes(hashed_docs)
    canonical_docs = (
        hashed_docs.join(duplicate_hashes, "hash", "left_semi")
        .groupBy("hash", "content")
        .agg(min_by("row", "rank").alias("row"))
    )
    return (
        hashed_docs.join(duplicate_hashes, "hash", "left_anti")
        .select("row")
        .union(canonical_docs.select("row"))
        .select("row.*")
    )


def content_hash(content: Column) -> Column:
    return md5(content)


def _with_content_hash(docs: DataFrame, payload: Column) -> DataFrame:
    text = text_or_empty()
    content = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE.decode(), text
    )
    rank = struct(
        (-length(text)).alias("shortness"),
        id_sort_key().alias("id"),
        xxhash64(text).alias("spacing"),
    )
    normalized_docs = docs.select(
        payload, rank.alias("rank"), content.cast("binary").alias("content")
    )
    return normalized_docs.withColumn("hash", content_hash(col("content")))


def _find_duplicate_hashes(hashed_docs: DataFrame) -> DataFrame:
    return prepare_lookup_table(hashed_docs.groupBy("hash").count().filter("count > 1"))
