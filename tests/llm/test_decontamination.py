import random
import re
from collections import Counter

import pytest

from shortfall.llm import decontamination
from shortfall.llm.decontamination import (
    build_index,
    measure_contamination,
    find_phrases,
)
from tests.llm.support import ascii_lower, row_multiset, make_documents_df

WINDOW = 4


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sample(seed: int, count: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_text() -> str:
        words = rng.choices(
            "a A b é É 7 rare".split(),
            [9, 3, 9, 4, 2, 2, 1],
            k=rng.randint(0, max_words),
        )
        return "".join(rng.choice([" ", ", ", "_", "\n"]) + word for word in words)[1:]

    return [(record_id, random_text()) for record_id in range(count)]


DOCS = sample(1, 60, 40)
ITEMS = [*sample(2, 12, 9), (99, "unknown a b a b")]


def reference_occurrences(slop: int) -> list[tuple]:
    matches = []
    for item_id, item_words in (
        (str(item_id), tokenize_words(text)) for item_id, text in ITEMS
    ):
        starts = range(max(len(item_words) - WINDOW + 1, bool(item_words)))
        for phrase, item_start in {
            tuple(item_words[offset : offset + WINDOW]): offset
            for offset in reversed(starts)
        }.items():
            for doc_id, words in (
                (doc_id, tokenize_words(text)) for doc_id, text in DOCS
            ):
                for start in (
                    position for position, word in enumerate(words) if word == phrase[0]
                ):
                    remaining_words = iter(
                        enumerate(words[start : start + len(phrase) + slop], start + 1)
                    )
                    ends = [
                        next(
                            (end for end, word in remaining_words if word == term), None
                        )
                        for term in phrase
                    ]
                    if all(ends):
                        matches.append(
                            (
                                doc_id,
                                item_id,
                                item_start,
                                start,
                                ends[-1],
                                ends[-1] - start == len(phrase),
                            )
                        )
    return matches


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(
        make_documents_df(spark, DOCS),
        str(tmp_path_factory.mktemp("index") / "segments"),
    )


@pytest.fixture(scope="module")
def items(spark):
    return make_documents_df(spark, ITEMS).toDF("item_id", "text")


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_matches_brute_force(index, items, slop):
    assert row_multiset(
        find_phrases(index, items, WINDOW, slop).drop("doc_key")
    ) == Counter(reference_occurrences(slop))


def test_multiple_query_blocks_share_one_index_scan(index, items, monkeypatch, capsys):
    monkeypatch.setattr(decontamination, "QUERY_BLOCK_BYTES", 40)
    matches = find_phrases(index, items, WINDOW)
    matches.explain()
    assert capsys.readouterr().out.count("FileScan") == 1 and row_multiset(
        matches.drop("doc_key")
    ) == Counter(reference_occurrences(0))


def test_measures_contamination_when_benchmark_needs_multiple_scans(
    index, items, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_SCAN", 2)
    monkeypatch.setattr(decontamination, "QUERY_BLOCK_BYTES", 200)
    matches = reference_occurrences(0)
    expected = Counter()
    for doc_id, text in DOCS:
        doc_matches = [match for match in matches if match[0] == doc_id]
        matched_positions = {
            position for match in doc_matches for position in range(*match[3:5])
        }
        expected[
            doc_id,
            len(tokenize_words(text)),
            len(matched_positions),
            tuple(sorted({match[1] for match in doc_matches})),
        ] += 1
    assert row_multiset(measure_contamination(index, items, WINDOW)) == expected


def test_documents_without_words_return_no_matches(spark, items):
    assert find_phrases(
        build_index(make_documents_df(spark, [(1, None), (2, "...")])), items
    ).isEmpty()
