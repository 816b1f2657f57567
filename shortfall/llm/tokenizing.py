"""Batch tokenization that produces the same ids as encoding each text individually.

Ids are *packed*: each text's ids are stored as one binary value of little-endian uint32.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shortfall.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    counts_to_offsets,
    concat_binary_ranges,
    flatten_bytes,
    flat_ids,
)

# Bytes of text per tokenizer call. The tokenizer's internal structures use on the order of 100x as much memory.
_BYTES_PER_CALL = 1 << 17
_WORDS_PER_STRING = 64
# Frequent words tend to appear early, so the cache keeps the first words it sees and never evicts.
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32

_IS_SPACE_OR_PUNCTUATION = bytes(code in b" \n.,;:!?" for code in range(256))
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MAY_END_WHITESPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, defaulting to `default_name` in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def ids_to_bytes(packed_ids: pa.Array, vocab_bytes: pa.Array) -> pa.Array:
    """Decode each row of packed ids to bytes, using `vocab_bytes` as the id-to-bytes lookup."""
    ids, offsets = flat_ids(packed_ids)
    if (
        ids.max(initial=0) >= len(vocab_bytes)
        or (tokens := vocab_bytes.take(ids)).null_count
    ):
        raise ValueError("an id is not in the vocabulary")
    return concat_binary_ranges(tokens, offsets)


class WordCache:
    """Splits texts into words at boundaries that no token spans, and encodes each distinct word only once."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words, self._known = encode_words, {}

    def encode(
        self, texts: pa.Array, boundary_mask_fn: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_boundary = boundary_mask_fn(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        return concat_binary_ranges(
            self._look_up(words.dictionary).take(words.indices),
            np.searchsorted(word_offsets, offsets),
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(False)
        cached = pa.array(list(map(self._known.get, words)), pa.binary())
        miss_idx = np.flatnonzero(cached.is_null().to_numpy(False))
        encoded = self._encode_words(distinct_words.take(miss_idx))
        cacheable = (
            entry
            for entry in zip(words[miss_idx], encoded.to_numpy(False))
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        self._known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self._known)))
        indices = np.arange(len(words))
        indices[miss_idx] = len(words) + np.arange(len(miss_idx))
        return pa.concat_arrays([cached, encoded]).take(indices)


class BatchEncoder:
    """Wraps a tokenizer defined in JSON. With `plain_specials`, special token strings are encoded as ordinary text.

    Byte-level tokenizers never merge across word boundaries, so their input is split into words and each distinct
    word is encoded once, which is several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._token_bytes = _token_bytes(json.loads(definition))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._token_bytes is None:
            return to_binary_array(*self._encode_whole(texts))
        return self._cache.encode(texts, _may_cut)

    @cached_property
    def spellings(self) -> pa.Array:
        """The raw bytes of each token, indexed by id."""
        if self._token_bytes is None:
            raise ValueError(
                "only the tokens of a plain byte-level tokenizer stand for bytes"
            )
        # The vocabulary stores visible Latin-1 bytes as themselves and maps all others to code points from U+0100 up.
        remapped_bytes = [
            code
            for code in range(256)
            if code == ord(" ") or not chr(code).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        vocab = enumerate(
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(len(self._token_bytes))
        )
        return pa.array(
            [
                (
                    token.encode()
                    if token_id in added_tokens
                    else token.translate(byte_decoder).encode("latin-1")
                )
                for token_id, token in vocab
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the tokens back into words by byte offset."""
        data, offsets = flatten_bytes(words)
        is_chunk_boundary = ~_may_cut(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_chunk_boundary]))
        return to_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_pylist()
        encoded = [
            np.array(encoding.ids, np.uint32)
            for chunk in iter_bounded_slices(
                np.diff(flatten_bytes(texts)[1]), _BYTES_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                strings[chunk], add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), counts_to_offsets(
            [len(ids) for ids in encoded]
        )


class SentencePieceEncoder:
    """Wraps a SentencePiece model that uses byte fallback and preserves whitespace. No prefix space is added.

    Texts are split at every character boundary where the two adjacent bytes never occur together in a piece.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            processor.id_to_piece(token_id)
            for token_id in range(processor.get_piece_size())
        ]
        vocab_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if processor.is_byte(token_id)
                else piece.replace("\u2581", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(vocab_bytes)
        self._are_apart = np.ones((256, 256), bool)
        self._are_apart[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for token in vocab_bytes for pair in zip(token, token[1:])
        }:
            self._are_apart[byte_pair] = False
        # Each word is prefixed with a sentinel character that never merges. It absorbs the model's dummy prefix space.
        self._lead_tokens = len(processor.encode("\0"))
        self._cache = WordCache(self._encode_words)
        probe = pa.array([" a  \n\U000e0001 ".encode()])
        if (
            "\0" in "".join(pieces)
            or ids_to_bytes(self._encode_words(probe), self.spellings) != probe
        ):
            raise ValueError(
                "the SentencePiece model must fall back on bytes and keep white space"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._cache.encode(texts, self._may_cut)

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._are_apart.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _encode_words(self, words: pa.Array) -> pa.Array:
        prefixed = ["\0" + word for word in words.cast(pa.string()).to_numpy(False)]
        encoded = self._processor.encode(prefixed, num_threads=1) if prefixed else []
        id_lists = pa.array(
            [ids[self._lead_tokens :] for ids in encoded], pa.list_(pa.uint32())
        )
        return to_binary_array(id_lists.values.to_numpy(), id_lists.offsets.to_numpy())


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    if config["normalizer"] or any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    ):
        return None
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _may_cut(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) marking where the byte-level regex is sure to split."""
    candidates = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_IS_SPACE_OR_PUNCTUATION), bool)
        )
        + 2
    )
    current_byte = data[candidates]
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    after_visible = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_MAY_END_WHITESPACE[prev2_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        current_byte <= ord(" "), after_visible, _IS_LETTER[prev_byte]
    )
    line_starts = candidates[after_visible & (current_byte == ord("\n"))] + 1
    is_boundary[line_starts[_IS_LETTER[data.take(line_starts, mode="clip")]]] = True
    return is_boundary
