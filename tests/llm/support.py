"""Helpers for building and inspecting small test corpora. All texts, keys and insults in these tests are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
# Fragments that split patterns or tokenizers handle as special cases.
_FRAGMENTS = [
    *"    \n\n\t\r\x00\x1c\x85\xa0\u2003\u3000\u0301\ufffd'''.,-=stAé日本½7📦",
    *"re ve ll the tion 12 <s> <0x41> <|endoftext|>".split(),
]
edge_case_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=30)


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    ids, texts = list(zip(*records)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def random_words(
    rng: random.Random, count: int, alphabet: str = "abdeilmnorstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, items: Sequence[str], num_edits: int, choices: Sequence[str]
) -> list[str]:
    """Return a copy of `items` with `num_edits` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randint(0, len(items))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[position : position + num_deleted] = rng.choices(choices, k=num_inserted)
    return items


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparison, converting arrays to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
