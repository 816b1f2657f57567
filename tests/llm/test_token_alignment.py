import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shortfall.llm import jobs, token_alignment
from shortfall.llm.byte_bpe import read_ranks
from shortfall.llm.token_alignment import (
    DEFAULT_A,
    DEFAULT_B,
    Aligner,
    align_tokens,
    compute_alignment_steps,
)
from shortfall.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    random_words,
    edge_case_texts,
    unpacked,
)


@cache
def tokenizers() -> tuple:
    tokenizer_a = Tokenizer.from_buffer(read_tokenizer(None, DEFAULT_A))
    tokenizer_a.encode_special_tokens = True
    a_vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    a_bytes_by_id = {rank: token for token, rank in read_ranks(a_vocab_path).items()}
    return (
        tokenizer_a,
        a_bytes_by_id,
        SentencePieceProcessor(model_proto=read_tokenizer(None, DEFAULT_B)),
    )


def tokens(text: str | None) -> list[list[tuple]]:
    """Encode the full text with both tokenizers and return each token's ID and start and end byte offsets."""
    tokenizer_a, a_bytes_by_id, tokenizer_b = tokenizers()

    def get_b_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    ids = tokenizer_a.encode(
        f" {text}", add_special_tokens=False
    ).ids, tokenizer_b.encode(text or "")
    token_bytes = [a_bytes_by_id[token_id] for token_id in ids[0]], [
        get_b_bytes(token_id) for token_id in ids[1]
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [[], []]
    spans = [pairwise([0, *accumulate(map(len, side))]) for side in token_bytes]
    return [
        [(token_id, *span) for token_id, span in zip(*side)] for side in zip(ids, spans)
    ]


def reference_alignment(text: str | None) -> list[tuple]:
    a_tokens, b_tokens = tokens(text)
    return [
        (a_id, b_id)
        for a_id, a_start, a_end in a_tokens
        for b_id, b_start, b_end in b_tokens
        if a_start < b_end and b_start < a_end
    ]


def groups(text: str | None) -> tuple:
    a_tokens, b_tokens = tokens(text)
    group_spans = pairwise(
        [0, *sorted({end for *_, end in a_tokens} & {end for *_, end in b_tokens})]
    )
    return tuple(
        tuple(
            tuple(token_id for token_id, _, end in side if low < end <= high)
            for side in (a_tokens, b_tokens)
        )
        for low, high in group_spans
    )


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "<s><|endoftext|>",
        "the cat and the dog " * 90,
        "a" * 2500,
        "📦" * 200,
        "x  \n",
    ]
    texts += [
        " ".join(random_words(random.Random(seed), seed, "aet1é日,"))
        for seed in range(50)
    ]
    return [*enumerate(texts), (20, texts[20]), (None, texts[21])]


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(
        read_tokenizer(None, DEFAULT_A).decode(), read_tokenizer(None, DEFAULT_B)
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(edge_case_texts | st.just("a▁ b"), min_size=1, max_size=4))
def test_batch_alignment_matches_per_text_tokenization(aligner, texts):
    *count_columns, a_ids, b_ids, _ = aligner.align(pa.array(texts))
    for i, text in enumerate(texts):
        expected_a, expected_b = (
            [token_id for token_id, *_ in side] for side in tokens(text)
        )
        assert (unpacked(a_ids[i].as_py()), unpacked(b_ids[i].as_py())) == (
            expected_a,
            expected_b,
        )
        assert [column[i] for column in count_columns] == [
            len(expected_a),
            len(expected_b),
            len(groups(text)),
            len(reference_alignment(text)),
        ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.sampled_from([1, 1, 1, 2, 3, 7, 8, 130, 300])),
        max_size=30,
    )
)
def test_alignment_steps_encode_token_boundaries_of_both_tokenizers(runs):
    steps = np.array([step for step, length in [*runs, (3, 1)] for _ in range(length)])
    actual = compute_alignment_steps(
        np.flatnonzero(steps & 1) + 1, np.flatnonzero(steps & 2) + 1
    )
    assert actual[actual > 0].tolist() == steps.tolist()


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 1_000_000])
def test_report_matches_brute_force_for_any_broadcast_limit(
    spread_spark, monkeypatch, tmp_path, records, broadcast_pairs
):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    pair_counts = Counter(
        pair for _, text in records for pair in set(reference_alignment(text))
    )
    max_count_by_a_id = {
        a_id: count for (a_id, _), count in reversed(pair_counts.most_common())
    }
    expected = Counter()
    for doc_id, text in records:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group)
            for group in groups(text)
        )
        sizes = [
            *map(len, tokens(text)),
            len(groups(text)),
            len(links := reference_alignment(text)),
        ]
        support = [
            sum(pair_counts[pair] == max_count_by_a_id[pair[0]] for pair in links),
            sum(pair_counts[pair] for pair in links),
        ]
        expected[
            (
                doc_id,
                *sizes,
                *support,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        ] += 1
    make_documents_df(spread_spark, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert row_multiset(jobs.aligned_tokens(spread_spark, tmp_path)) == expected


def test_extracts_token_groups_as_nested_arrays(spark, records):
    groups_df = token_alignment.extract_token_groups(
        align_tokens(make_documents_df(spark, records))
    )
    assert row_multiset(groups_df) == Counter(
        (doc_id, groups(text)) for doc_id, text in records
    )


def test_pairs_missing_from_reference_corpus_add_no_support(spark):
    pair_counts_df = token_alignment.count_token_pairs(
        align_tokens(make_documents_df(spark, [(1, "the the"), (2, "the")]))
    )
    aligned_df = align_tokens(make_documents_df(spark, [(3, "the dog the")]))
    assert row_multiset(
        token_alignment.compute_link_support(aligned_df, pair_counts_df, "n_links")
    ) == {(3, 2, 4): 1}
