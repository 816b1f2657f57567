import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shortfall.llm import byte_bpe
from shortfall.llm.arrays import HashIndex
from shortfall.llm.byte_bpe import BytePairEncoder, decode_ids, encode_texts, read_ranks
from shortfall.llm.pretokens import DEFAULT_PATTERN, character_classes, usual_pretokens
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    random_words,
    edge_case_texts,
    unpacked,
)


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = DEFAULT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def assert_encoded_alike():
    encoder = BytePairEncoder(read_ranks())
    reference_encode = make_tiktoken_encoder(read_ranks())

    def assert_matches_tiktoken(texts: list[str], **options) -> None:
        encoded = encoder.encode_usual(
            pa.array(texts), character_classes(), **options
        ).to_pylist()
        assert list(map(unpacked, encoded)) == list(map(reference_encode, texts))

    return assert_matches_tiktoken


@settings(max_examples=200, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_token_ids_match_tiktoken(assert_encoded_alike, texts):
    assert_encoded_alike(texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5), st.integers(1, 12))
def test_token_ids_are_independent_of_chunk_boundaries(
    assert_encoded_alike, texts, chunk_bytes
):
    assert_encoded_alike(texts, stretch_bytes=chunk_bytes)


@pytest.mark.parametrize("phrase", ["we'll  see\n", "日本語。", "12.5,"])
def test_long_text_is_pretokenized_in_bounded_chunks(
    assert_encoded_alike, monkeypatch, phrase
):
    chunk_sizes = []

    def pretokenize_spy(texts: pa.Array, char_classes: np.ndarray) -> tuple:
        chunk_sizes.append(sum(map(len, texts.to_pylist())))
        return usual_pretokens(texts, char_classes)

    monkeypatch.setattr(byte_bpe, "usual_pretokens", pretokenize_spy)
    assert_encoded_alike(["", phrase * 3000, "", phrase], stretch_bytes=1000)
    assert max(chunk_sizes) < 1020 and sum(chunk_sizes) == 3001 * len(phrase.encode())


def test_pretokenization_matches_tiktoken_across_code_points(assert_encoded_alike):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 97),
    ]
    assert_encoded_alike(
        [f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points]
    )


def test_encodes_pretokens_of_any_length(assert_encoded_alike):
    rng = random.Random(1)
    lengths = [1, 2, 3, 4, 5, 255, 256, 257, 511, 512, 513, 30_000]
    alphabets = ["a", "ab", " ", "=-", "etaoin日"]
    assert_encoded_alike(
        [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in alphabets
            for length in lengths
        ]
    )


@pytest.mark.parametrize("widest_row", [0, 512])
def test_matrix_and_heap_merges_support_arbitrary_rank_order(monkeypatch, widest_row):
    """With shuffled ranks, a merge can create a lower-ranked pair, and some tokens may be unreachable by merging."""
    monkeypatch.setattr(byte_bpe, "WIDEST_ROW", widest_row)
    for rng in map(random.Random, range(60)):
        tokens = sorted(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        tokens += [bytes([byte_value]) for byte_value in range(256)]
        ranks = {
            token: rank for rank, token in enumerate(rng.sample(tokens, len(tokens)))
        }
        words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(50)]
        encoded = (
            BytePairEncoder(ranks).encode(pa.array(words, pa.binary())).to_pylist()
        )
        assert list(map(unpacked, encoded)) == list(
            map(make_tiktoken_encoder(ranks), words)
        )


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(-20, 20)),
    st.lists(st.integers(-20, 20)),
)
def test_hash_index_matches_dict_lookup(keys, extra_keys):
    positions = {key: position for position, key in enumerate(keys)}
    lookup_keys = [*keys, *extra_keys]
    actual = HashIndex(np.array(list(keys), np.int64)).find(
        np.array(lookup_keys, np.int64)
    )
    assert actual.tolist() == [positions.get(key, -1) for key in lookup_keys]


@pytest.mark.parametrize(
    "pattern", [DEFAULT_PATTERN, r"\p{N}{1,3}|(\s?)[^\s\p{N}]+|\s"]
)
def test_documents_round_trip_without_shuffle(spark, capsys, pattern):
    texts = [
        None,
        "",
        "It's 12345  o'clock\n",
        *(" ".join(random_words(random.Random(n), n, "aeé日t📦")) for n in range(40)),
    ]
    records = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    reference_encode = make_tiktoken_encoder(read_ranks(), pattern)
    encoded = encode_texts(make_documents_df(spark, records), pattern=pattern)
    assert Counter(
        (row.doc_id, row.n_tokens, *unpacked(row.ids)) for row in encoded.collect()
    ) == Counter(
        (doc_id, len(reference_encode(text or "")), *reference_encode(text or ""))
        for doc_id, text in records
    )
    decoded = decode_ids(encoded)
    assert row_multiset(decoded, "doc_id", "decoded") == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in records
    )
    decoded.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_handles_invalid_utf8_null_ids_and_unknown_ids(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF62') AS text")
    assert decode_ids(encode_texts(invalid_utf8_df)).first().decoded == "a�b".encode()
    assert (
        decode_ids(spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids")).first().decoded
        == b""
    )
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids(spark.sql("SELECT 1 AS doc_id, x'FFFFFF00' AS ids")).first()


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        read_ranks(tmp_path / "ranks")
