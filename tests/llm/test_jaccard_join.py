import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shortfall.llm import jaccard_join, tiles
from shortfall.llm.corpus import checkpoint_and_free_shuffle
from shortfall.llm.jaccard_join import (
    SimilarityConfig,
    bitmap,
    fold_bitmaps,
    near_duplicate_groups,
    find_similar_pairs,
)
from shortfall.operators import skew
from tests.llm.support import (
    ascii_lower,
    row_multiset,
    make_documents_df,
    apply_random_edits,
    random_words,
    split_on_whitespace,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_on_whitespace(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(shingle_sets: dict[int, frozenset], percent: int) -> list[tuple]:
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [pair for pair in pairs if pair[2] and 100 * pair[2] >= percent * pair[3]]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Build chained and independent edits near the threshold, boilerplate, short texts, and a pair exactly at it."""
    rng = random.Random(1)
    boilerplate, texts = random_words(rng, 60), []
    for length in (12, 40, 90, 200):
        chain = base = random_words(rng, length)
        for _ in range(25):
            chain = apply_random_edits(rng, chain, rng.randint(0, 2), base)
            texts += [chain, apply_random_edits(rng, base, rng.randint(0, 4), base)]
    texts += [boilerplate + random_words(rng, rng.randint(3, 25)) for _ in range(60)]
    boundary_words = random_words(rng, 14)
    texts = [
        *map(
            " ".join, [*texts, boundary_words, boundary_words[:12], boundary_words[3:]]
        ),
        None,
        "",
        " ",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("percent, width, tile_side", [(80, 5, 128), (60, 2, 6)])
def test_groups_match_brute_force(
    spread_spark, monkeypatch, records, wanted, percent, width, tile_side
):
    monkeypatch.setattr(tiles, "TILE_SIDE", tile_side)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in records}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, *_ in brute_force_links(shingle_sets, percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    groups_df = near_duplicate_groups(
        make_documents_df(spread_spark, records), SimilarityConfig(percent / 100, width)
    )
    assert row_multiset(groups_df.drop("doc_key")) == Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )
    assert max(expected_pairs(wanted).values()) == 1


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, records):
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in records}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets.items(), reverse=True)
        if shingle_set
    }
    links_df, membership_df = find_similar_pairs(make_documents_df(spark, records))
    assert row_multiset(links_df) == Counter(
        brute_force_links(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()}, 80
        )
    )
    assert row_multiset(membership_df) == Counter(
        (doc_id, min_id_by_set.get(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    )


@pytest.fixture
def wanted(monkeypatch) -> list:
    """Capture the rows that tiles use to fetch shingle arrays and list the candidate pairs to intersect."""
    captured = []
    original_wanted = jaccard_join._wanted

    def spy(*args):
        requests_df = checkpoint_and_free_shuffle(original_wanted(*args))
        captured.append(requests_df.collect())
        return requests_df

    monkeypatch.setattr(jaccard_join, "_wanted", spy)
    return captured


def expected_pairs(request_batches: list) -> Counter:
    pair_counts = Counter()
    for rows in request_batches:
        doc_id_by_slot = {
            (row.pool, row.band, row.tile, row.slot): row.doc_id for row in rows
        }
        pair_counts.update(
            frozenset({row.doc_id, doc_id_by_slot[(*row[:3], slot)]})
            for row in rows
            for slot in row.partners
        )
    return pair_counts


def test_large_near_duplicate_cluster_fetches_few_arrays_per_document(spark, wanted):
    words = random_words(random.Random(2), 120)
    # The pool's minimum ID belongs to a document that falls just below the similarity threshold with the others.
    records = [
        (0, " ".join(words[:90])),
        *((doc_id, " ".join([*words, str(doc_id)])) for doc_id in range(1, 3001)),
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, records))
    assert (
        row_multiset(groups_df, "component_id") == {(0,): 1, (1,): 3000}
        and sum(map(len, wanted)) < 3 * 3000
    )


def test_near_duplicate_tile_needs_one_intersection_per_document(monkeypatch):
    intersected = []
    original_intersections = jaccard_join.intersections
    monkeypatch.setattr(
        jaccard_join,
        "intersections",
        lambda *args: intersected.extend(args[1]) or original_intersections(*args),
    )
    shingle_sets = [
        np.array([*range(50), 50 + slot], np.uint64).tobytes() for slot in range(100)
    ]
    tile = {
        n: {"doc_id": n, "component": n, "shingles": shingle_set, "partners": range(n)}
        for n, shingle_set in enumerate(shingle_sets)
    }
    assert (
        len(
            list(
                jaccard_join.verify_candidate_pairs(
                    tile, SimilarityConfig(), skip_connected=True
                )
            )
        )
        == len(intersected)
        == 99
    )


def test_shared_boilerplate_just_below_threshold_yields_few_candidate_pairs(
    spark, wanted
):
    rng = random.Random(3)
    boilerplate = random_words(rng, 170)
    texts = [
        " ".join([*boilerplate, str(i), *random_words(rng, 20)]) for i in range(5000)
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, enumerate([*texts, " ".join(boilerplate)]))
    )
    assert row_multiset(groups_df, "component_id") == {(0,): 5001}
    assert expected_pairs(wanted).total() < 1.05 * 5000


@given(st.sets(st.integers(0, 2000)), st.sets(st.integers(0, 2000)))
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(
    left_set, right_set
):
    bitmaps = [
        bitmap(np.array(sorted(values), np.uint64)) for values in (left_set, right_set)
    ]
    left, right = fold_bitmaps(bitmaps, min(map(len, bitmaps)))
    assert np.bitwise_count(left ^ right).sum() <= len(left_set ^ right_set)


def test_hot_bucket_splits_into_bounded_tiles_covering_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_SIDE", 10)
    entries_df = spark.range(200).selectExpr("0 AS bucket", "id AS record")
    tile_rows = (
        tiles.tiles(entries_df.filter("record < 50"), entries_df, ["bucket"])
        .drop("bucket", "tile")
        .collect()
    )
    pair_counts = Counter(
        (probe, member)
        for tile in tile_rows
        for probe in tile.seekers
        for member in tile.members
    )
    assert (
        len(pair_counts) == pair_counts.total() == 50 * 200
        and max(len(side) for tile in tile_rows for side in tile) <= 25
    )
