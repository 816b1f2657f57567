import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shortfall.llm.words import hash_word_ngrams, split_words
from tests.llm.support import ascii_lower, split_on_whitespace

TEXTS = st.lists(st.text("aaaaaaAÉé\x00 \t\x1c ", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
def test_split_words_matches_reference_tokenizer_and_respects_text_boundaries(texts):
    words = split_words(pa.array(["ignored", *texts])[1:], lower=True)
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    actual = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [split_on_whitespace(ascii_lower(text)) for text in texts]


@given(TEXTS, st.integers(1, 3))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = split_words(pa.array(texts))
    tokens = words.spellings().to_pylist()
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]
    hashes = hash_word_ngrams(words.hashes(), ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )
