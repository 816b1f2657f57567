import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from shortfall.llm import line_dedup, tiles
from shortfall.llm.edit_distance import PackedStrings
from shortfall.llm.line_dedup import remove_repeated_lines
from tests.llm.support import row_multiset, make_documents_df, apply_random_edits


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_line_dedup(
    records: list[tuple[int, list[str]]], max_edits: int, min_chars: int
) -> Counter:
    def is_duplicate(line: str, earlier_line: str) -> bool:
        allowed_edits = (
            max_edits if min(len(line), len(earlier_line)) >= min_chars else 0
        )
        return (
            abs(len(line) - len(earlier_line)) <= allowed_edits
            and levenshtein(line, earlier_line) <= allowed_edits
        )

    seen, expected = set(), Counter()
    for doc_id, lines in sorted(records):
        removed_indices = []
        for index, line in enumerate(lines):
            if line.strip():
                removed_indices += [index] * any(
                    is_duplicate(line, earlier_line) for earlier_line in seen
                )
                seen.add(line)
        text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        expected[
            doc_id, len(lines), len(removed_indices), tuple(removed_indices), text
        ] += 1
    return expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab📦", max_size=9), min_size=1, max_size=14), st.integers(0, 4)
)
def test_banded_edit_distance_matches_full_levenshtein(strings, max_edits):
    left_indices, right_indices = np.indices((len(strings),) * 2).reshape(2, -1)
    expected = [
        levenshtein(left, right) <= max_edits for left in strings for right in strings
    ]
    assert (
        PackedStrings(pa.array(strings))
        .within_edits(left_indices, right_indices, max_edits)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("max_edits, tile_side", [(2, 128), (3, 4)])
def test_removed_lines_match_brute_force(
    spread_spark, monkeypatch, max_edits, tile_side
):
    monkeypatch.setattr(tiles, "TILE_SIDE", tile_side)
    rng = random.Random(max_edits)
    alphabet = "abcé📦 "
    min_chars = 8
    base_lines = [
        rng.choices(alphabet, k=length) for length in (0, 3, 8, 9, 10, 14, 15, 22, 23)
    ]

    def random_line() -> str:
        return "".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5), alphabet)
        )

    records = [
        (doc_id, [random_line() for _ in range(rng.randint(1, 8))])
        for doc_id in rng.sample(range(500), 70)
    ]
    docs = make_documents_df(
        spread_spark, [(doc_id, "\n".join(lines)) for doc_id, lines in records]
    )
    assert row_multiset(
        remove_repeated_lines(docs, max_edits, min_chars)
    ) == brute_force_line_dedup(records, max_edits, min_chars)


def test_templated_lines_with_typos_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDED_LINES", 20)
    rng = random.Random(1)

    def random_line() -> str:
        template = rng.choice(["by é member #########", "## of our own set ###"])
        chars = [rng.choice("012") if char == "#" else char for char in template]
        return "".join(
            apply_random_edits(rng, chars, rng.choice([0, 0, 0, 1, 2]), "012e")
        )

    records = [
        (doc_id, [random_line() for _ in range(5)])
        for doc_id in rng.sample(range(500), 60)
    ]
    docs = make_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in records]
    )
    assert row_multiset(remove_repeated_lines(docs, 2, 8)) == brute_force_line_dedup(
        records, 2, 8
    )


def test_templated_lines_need_bounded_comparisons_per_line(spark, monkeypatch):
    rng, comparison_counts = random.Random(2), []

    def spy_tiles(*args):
        tiles_df = tiles.tiles(*args)
        comparison_counts.append(
            tiles_df.agg(expr("sum(size(seekers) * size(members))")).first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(line_dedup, "tiles", spy_tiles)
    lines = [
        f"Posted by a registered member, ref {rng.randrange(10**16):016}"
        for _ in range(20_000)
    ]
    variants = [
        "".join(apply_random_edits(rng, line, 2, "0123456789")) for line in lines[:100]
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, enumerate(lines + variants))
    )
    assert sorted(
        row.doc_id for row in deduped_df.filter("n_removed > 0").collect()
    ) == list(range(20_000, 20_100))
    assert sum(comparison_counts) < 2 * line_dedup.CROWDED_LINES * len(lines)


def test_sequentially_numbered_lines_deduplicate_in_few_split_rounds(
    spark, monkeypatch
):
    split_rounds = []
    original_new_cuts = line_dedup._new_cuts
    monkeypatch.setattr(
        line_dedup,
        "_new_cuts",
        lambda *args: split_rounds.append(1) or original_new_cuts(*args),
    )
    lines = [f"Posted by a registered member, ref {i:09}" for i in range(20_000)]
    deduped_df = remove_repeated_lines(make_documents_df(spark, enumerate(lines)))
    assert (
        row_multiset(deduped_df.filter("n_removed = 0"), "doc_id") == {(0,): 1}
        and len(split_rounds) <= 3
    )
