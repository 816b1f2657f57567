"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, exact duplicates, near-duplicates and benchmark-contaminated documents, then packs the rest.
Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `labels` and `benchmark`. Filter
stages return a subset of their input rows with all columns unchanged, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from shortfall.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    jobs,
    packing,
    toxicity,
)
from shortfall.sources.storage import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop those scored as toxic. Null texts and texts without cues are kept."""
    return toxicity.drop_toxic(docs, jobs.build_toxicity_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Identical rows and null or blank texts are deduplicated too."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group sharing 80% of its five-word shingles. Texts without words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece with its token `ids`. Null text counts as empty."""
    return jobs.build_piece_report(packing.pack_documents(docs), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on `documents`. Each writes under `output`, a new directory, and the next reads that result."""
    output_dir = resolve_output_folder(spark, output)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
