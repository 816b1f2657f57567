"""Jobs that run each operator with its default settings on the tables in a source folder.

A source contains `documents` and, for some jobs, `labels`, `benchmark` or `embeddings`, as `<name>.parquet`. Jobs report
on every row and output digests instead of text; use the operators directly to get the texts, spans and token ids.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from shortfall.llm import (
    byte_bpe,
    clustering,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    secret_scan,
    sharding,
    substring_dedup,
    token_alignment,
    toxicity,
)
from shortfall.llm.corpus import doc_key, checkpoint_and_free_shuffle
from shortfall.operators.skew import MIN_PARTITION_BYTES
from shortfall.sources.storage import get_file_version, resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
_ROW_GROUP_BYTES = 128 << 20


def read(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a source table with all its columns. A folder without files is read as an empty table."""
    path = f"{source}/{table_name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents. A single small file is repartitioned, since Spark would run its one row group on one core."""
    docs = read(spark, source, "documents")
    _, file_size = get_file_version(spark, f"{source}/documents.parquet") or (None, 0)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, file_size // MIN_PARTITION_BYTES
    )
    return (
        docs.repartition(num_partitions, doc_key())
        if num_partitions > 1 and file_size < _ROW_GROUP_BYTES
        else docs
    )


def held_out() -> Column:
    """Flag the 25% of documents held out from training. Documents with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(True)).alias(
        "held_out"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.near_duplicate_groups(read_documents(spark, source)).drop(
        "doc_key"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, source)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), *predictions.columns[1:])


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's lines within edit distance 2 of an earlier line, and a digest of the remaining text."""
    cleaned = line_dedup.remove_repeated_lines(read_documents(spark, source))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the member that is retained."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, source))


def curve_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign each document a slot in shards with equal row counts, clustered by language, source and length."""
    return sharding.assign_shards(
        read_documents(spark, source), shards, balance="rows"
    ).select(
        "row.doc_id",
        "size",
        crc32(coalesce("row.text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_overlap(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Measure each document's 10-gram word overlap with the benchmark. The index is stored under `output`."""
    index = decontamination.build_index(
        read_documents(spark, source), f"{resolve_output_folder(spark, output)}/index"
    )
    return decontamination.measure_contamination(
        index, read(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of those in a known format."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_secrets(read_documents(spark, source)).select(
        "doc_id",
        *(count_secrets(kind) for kind, _, _ in secret_scan.KNOWN_FORMS),
        sha2(
            format_spans(
                F.filter("secrets", lambda span: span.kind != secret_scan.RANDOM)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.RANDOM),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that repeat an earlier twenty-word passage, with a digest of the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(read(spark, source, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, source: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents that have labels in the source and are not held out."""
    return toxicity.train_toxicity_model(
        docs.filter(~held_out()), read(spark, source, "labels").filter(~held_out())
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being labelled toxic."""
    docs = read_documents(spark, source)
    scored = toxicity.score_toxicity(docs, build_toxicity_model(spark, docs, source))
    return scored.select("doc_id", held_out(), *scored.columns[1:])


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and report the position of each piece."""
    return build_piece_report(packing.pack_documents(read_documents(spark, source)))


def build_piece_report(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    return byte_bpe.decode_ids(
        byte_bpe.encode_texts(read_documents(spark, source))
    ).select(
        "doc_id",
        expr("octet_length(ids) DIV 4 AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and report link frequencies. Alignments are stored under `output`."""
    path = f"{resolve_output_folder(spark, output)}/alignments"
    alignments = token_alignment.store_alignments(
        token_alignment.align_tokens(read_documents(spark, source)), path
    )
    summary_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest = token_alignment.groups_digest().alias("groups_sha256")
    link_support = token_alignment.compute_link_support(
        alignments,
        token_alignment.count_token_pairs(alignments),
        *summary_columns,
        digest,
    )
    return link_support.select(*summary_columns, "n_best", "count_sum", "groups_sha256")


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each vector to one of 16 clusters after three iterations, with the inertia and a centroid digest."""
    embeddings = read(spark, source, "embeddings")
    centroids = clustering.fit_centroids(embeddings)
    assignments = checkpoint_and_free_shuffle(
        clustering.assign_clusters(embeddings, centroids)
    )
    # Small enough to broadcast: one row per centroid.
    clusters = broadcast(clustering.describe_clusters(assignments, centroids))
    digest = sha2("centroid", 256).alias("centroid_sha256")
    return assignments.join(clusters, "cluster").select(
        *assignments.columns, "cluster_inertia", "inertia", digest
    )
