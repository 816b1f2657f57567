import random
from collections import Counter

import numpy as np
import pytest

from shortfall.llm.count_min import CountMinSketch, Route
from shortfall.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import make_documents_df, random_words, split_on_whitespace


@pytest.mark.parametrize(
    "window, block_bytes, sketch_bits, fan_out",
    [(20, 4 << 20, 24, 256), (20, 1500, 12, 256), (3, 400, 2, 256), (20, 400, 16, 3)],
)
def test_removed_words_match_brute_force_for_any_sketch_size_and_routing(
    spark, window, block_bytes, sketch_bits, fan_out
):
    rng = random.Random(window)
    passages = [
        random_words(rng, length, "aé📦A") for length in (2, 19, 20, 21, 55)
    ] + [["la"] * 45]

    def random_text() -> str:
        parts = [
            rng.choice([*passages, random_words(rng, 25)])
            for _ in range(rng.randint(0, 4))
        ]
        return "".join(
            word + rng.choice([" ", "\n", " \t"]) for part in parts for word in part
        )

    records = [(doc_id, random_text()) for doc_id in rng.sample(range(-99, 99), 60)]
    seen, expected = set(), {}
    for doc_id, words in sorted(
        (doc_id, split_on_whitespace(text)) for doc_id, text in records
    ):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        expected[doc_id] = (
            len(words),
            len(removed_indices),
            deduped_text,
            sorted(removed_indices),
        )

    result = remove_repeated_passages(
        make_documents_df(spark, records), window, block_bytes, sketch_bits, fan_out
    ).collect()
    assert len(result) == len(records)
    assert {
        row.doc_id: (
            *row[1:4],
            [index for span in row.removed for index in range(*span)],
        )
        for row in result
    } == expected


@pytest.mark.parametrize("bits, most_false", [(6, 1.0), (18, 0.01)])
def test_merged_sketches_never_underestimate_and_rarely_overestimate(bits, most_false):
    rng = np.random.default_rng(1)
    key_space = rng.integers(0, 2**32, 40_000, np.uint32)
    sketch = CountMinSketch(bits)
    exact_counts = Counter()
    for _ in range(10):
        keys, batch_counts = np.unique(rng.choice(key_space, 3000), return_counts=True)
        sketch.merge(keys, batch_counts > 1)
        exact_counts.update(dict(zip(keys.tolist(), batch_counts)))
    error = sketch.estimate(np.array(list(exact_counts), np.uint32)) - np.minimum(
        list(exact_counts.values()), 2
    )
    assert error.min() >= 0 and error.mean() <= most_false


def test_shuffled_rows_scale_near_linearly_with_block_count():
    def count_shuffled_rows(n_blocks: int) -> int:
        route, senders, n_rows = Route.to(n_blocks // 4, fan_out=4), range(n_blocks), 0
        while route.hops:
            keys = np.arange(route.shards) << 32
            rows_per_node = Counter(
                node
                for sender in senders
                for node in route.split(sender, keys, keys < 0)[0].tolist()
            )
            assert max(rows_per_node.values()) <= 4 * route.fan
            route, senders, n_rows = (
                route.onward(),
                rows_per_node,
                n_rows + rows_per_node.total(),
            )
        return n_rows

    assert 4 <= count_shuffled_rows(1024) / count_shuffled_rows(256) < 5.5
    assert Route.to(100 * 10**12 // (16 << 20), 256).hops == 3
