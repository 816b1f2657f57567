import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shortfall.llm.arrays import flat_ids
from shortfall.llm.packing import (
    DEFAULT_TOKENIZER,
    first_fit,
    pack_documents,
    build_padded_sequences,
)
from shortfall.llm.tokenizing import BatchEncoder
from tests.llm.support import row_multiset, make_documents_df, random_words

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "the",
    "'s",
    "'",
    "é",
    "à",
    "12",
    "📦",
]


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_tokenization(name):
    encoder = BatchEncoder(read_tokenizer_file(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(name))
    text_strategy = st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, ".", ",", "\n", "A", "<|endoftext|>"]),
        max_size=25,
    ).map("".join)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(text_strategy, min_size=1, max_size=4), min_size=1, max_size=3
        )
    )
    def check_batches(batches):
        for batch in batches:
            ids, offsets = flat_ids(encoder.encode(pa.array(batch)))
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in batch
            ]
            assert [
                text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
            ] == expected

    check_batches()


@given(st.lists(st.integers(1, 10), max_size=40))
def test_tree_based_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 10))) == expected


def test_packed_documents_round_trip_with_minimal_padding(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    records = [
        (doc_id, " ".join(random_words(rng, int(rng.expovariate(1 / 25)))))
        for doc_id in range(900)
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, records), capacity=128, group_bytes=70_000
    )
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces_df, 128, pad_id=-1).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert restored == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in records
    }

    padding = sum(row.input_ids.count(-1) for row in sequences.values())
    assert (
        padding
        == 128 * len(sequences) - sum(map(len, restored.values()))
        < 0.02 * 128 * len(sequences)
    )
    assert len({sequence_id >> 32 for sequence_id in sequences}) == 3
    assert row_multiset(
        pack_documents(
            make_documents_df(spark, records[::-1], 1), capacity=128, group_bytes=70_000
        )
    ) == row_multiset(pieces_df)


def test_group_packing_matches_reference_first_fit_decreasing(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    records = [
        (doc_id, " ".join(random_words(rng, rng.randint(0, 40))))
        for doc_id in range(150)
    ]
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        for doc_id, text in records
    }
    pieces = [
        (min(n_tokens - start, 64), doc_id, start)
        for doc_id, n_tokens in token_counts.items()
        for start in range(0, n_tokens, 64)
    ]
    bin_loads, expected = [0] * len(pieces), []
    for length, doc_id, start in sorted(pieces, key=lambda piece: -piece[0]):
        sequence_id = next(i for i, load in enumerate(bin_loads) if load + length <= 64)
        expected.append(
            (
                doc_id,
                start,
                length,
                token_counts[doc_id],
                sequence_id,
                bin_loads[sequence_id],
            )
        )
        bin_loads[sequence_id] += length
    assert sorted(
        pack_documents(make_documents_df(spark, records), capacity=64)
        .drop("ids")
        .collect()
    ) == sorted(expected)
