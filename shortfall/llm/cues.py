"""Select toxicity cues: words, stems and two-word phrases that are significantly more frequent in toxic texts.

There is no minimum effect size and no cap on the sample size, so more labelled text yields cues with weaker effects.
Features are 64-bit hashes of lowercased text.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    log,
    shiftright,
)

from shortfall.llm.arrays import run_start_mask, splitmix64_mix
from shortfall.llm.corpus import (
    SkewAwareLookup,
    map_text_batches,
    checkpoint_and_free_shuffle,
    broadcast_record,
)
from shortfall.llm.words import NOT_ALPHANUMERIC, Words, split_words

# Token for non-cue words, also used as padding before and after a text.
OTHER_TOKEN = 0

_STEM_BYTES = (7, 6, 5, 4)
# Within a bucket of features of similar frequency, at most one corpus in this many yields a false positive.
_CAUTION = 2
# Upper bound on the expected fraction of cues that are false positives.
_FALSE_DISCOVERY_RATE = 0.05
# Minimum and maximum Bloom filter size. Within these bounds, it has about one 64-bit cell per feature.
_SIEVE_CELLS = (1 << 16, 1 << 22)
# Number of bits a feature sets in its cell. Their indices come from the low bits of the feature hash.
_PREFILTER_BITS = 4


class Sieve(NamedTuple):
    """Bloom filter over a table of features. False positives are rare unless it holds millions of features."""

    cells: np.ndarray

    @classmethod
    def of(cls, features: SkewAwareLookup) -> "Sieve":
        cells = np.zeros(
            np.clip(1 << features.count.bit_length(), *_SIEVE_CELLS), np.int64
        )
        cell_index = shiftright("token", 6 * _PREFILTER_BITS).bitwiseAND(len(cells) - 1)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(token >> {6 * i} & 63))" for i in range(_PREFILTER_BITS)
        )
        indices, masks = (
            features.rows.groupBy(cell_index)
            .agg(expr(f"bit_or({mask_sql})"))
            .toArrow()
            .columns
        )
        cells[indices.to_numpy()] = masks.to_numpy()
        return cls(cells)

    def passing(self, features: np.ndarray) -> np.ndarray:
        """Return the indices of the features that pass the filter."""
        cells = self.cells[(features >> 6 * _PREFILTER_BITS) & (len(self.cells) - 1)]
        indices = np.flatnonzero(cells != 0)
        for i in range(_PREFILTER_BITS):
            indices = indices[
                cells[indices] >> (features[indices] >> 6 * i & 63) & 1 == 1
            ]
        return indices


def tokenize_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64_mix(
        splitmix64_mix(first.view(np.uint64)) + second.view(np.uint64)
    ).view(np.int64)


def extract_cue_bigrams(
    words: Words, sieve: Sieve
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, previous token and token of each bigram with a token that passes the Bloom filter.

    A word's token is the first of these to pass: the whole word, its stems from longest to shortest, the phrase it ends.
    """
    features = _hash_word_features(words)
    tokens = np.full(len(features[0]), OTHER_TOKEN)
    for hashes in reversed([*features, _hash_phrases(features[0], words)]):
        matched = sieve.passing(hashes)
        tokens[matched] = hashes[matched]
    prev_tokens = _lag_by_word(tokens, words)
    indices = np.flatnonzero((tokens != OTHER_TOKEN) | (prev_tokens != OTHER_TOKEN))
    return (
        np.searchsorted(words.bounds, indices, "right") - 1,
        prev_tokens[indices],
        tokens[indices],
    )


def select_significant_cues(examples: DataFrame, words: float) -> DataFrame:
    """Return each cue's `token` and smoothed toxic rate (`share`), given examples with `text`, `toxic` and `weight`.

    Each feature gets a likelihood-ratio test, corrected for the number of features of similar frequency.
    The Benjamini-Hochberg procedure then tightens the threshold: the fewer features pass, the stricter it gets.
    """
    feature_counts = checkpoint_and_free_shuffle(
        _aggregate_feature_counts(examples, _count_word_features)
    )
    bucket = expr("int(4 * log2(greatest(seen, 1)))")
    bucket_totals = np.zeros((4 * 64, 3))
    for bucket_id, *totals in (
        feature_counts.groupBy(bucket)
        .agg(F.sum("seen"), F.sum("toxic"), F.count("*"))
        .collect()
    ):
        bucket_totals[bucket_id] = totals
    total_weight, toxic_weight, _ = bucket_totals.sum(axis=0).tolist()
    if toxic_weight in (0, total_weight):
        return feature_counts.select("token", lit(0.0).alias("share")).limit(0)
    base_rate = toxic_weight / total_weight
    rate = col("toxic") / col("seen")
    kl_divergence = rate * log(rate / base_rate) + coalesce(
        (1 - rate) * log((1 - rate) / (1 - base_rate)), lit(0)
    )

    def filter_significant(counts: DataFrame, num_tests: Column) -> DataFrame:
        score = col("seen") * kl_divergence - log(num_tests + 10)
        return counts.withColumn("surprise", score).filter(
            (rate > base_rate) & (score > np.log(_CAUTION))
        )

    # At most words / n phrases occur n times. Skip counting a phrase in non-toxic texts if it would fail the test
    # even with a count of 0 there.
    num_phrase_tests = words / col("seen")
    toxic_phrase_counts = _aggregate_feature_counts(
        examples.filter("toxic"), _count_phrase_features
    )
    candidates = SkewAwareLookup(
        filter_significant(toxic_phrase_counts, num_phrase_tests).select("token")
    )
    get_bloom_filter = broadcast_record(examples, Sieve.of(candidates))
    phrase_counts = _aggregate_feature_counts(
        examples, lambda batch: _count_phrase_features(batch, get_bloom_filter())
    )
    num_word_tests = expr(
        f"array({', '.join(map(str, bucket_totals[:, 2].astype(int)))})"
    )[bucket]
    cues = checkpoint_and_free_shuffle(
        filter_significant(feature_counts, num_word_tests).union(
            filter_significant(phrase_counts, num_phrase_tests)
        )
    )
    cues = _filter_by_fdr(cues, families=2 * np.count_nonzero(bucket_totals[:, 2]))
    return cues.select(
        "token", ((col("toxic") + base_rate) / (col("seen") + 1)).alias("share")
    )


def _filter_by_fdr(scored_features: DataFrame, families: int) -> DataFrame:
    """Control the false discovery rate, expecting exp(-s) false positives with `surprise` >= s per test family."""
    binned_score = floor(4 * least("surprise", lit(50))) / 4
    threshold, num_discoveries = np.inf, 0
    for score, count in sorted(
        scored_features.groupBy(binned_score).count().collect(), reverse=True
    ):
        num_discoveries += count
        if families * np.exp(-score) <= _FALSE_DISCOVERY_RATE * num_discoveries:
            threshold = score
    return scored_features.filter(binned_score >= threshold)


def _hash_word_features(words: Words) -> list[np.ndarray]:
    """Return the whole-word hashes, followed by the stem hashes from longest stem to shortest."""
    stem_hashes = (splitmix64_mix(words.stems(length)) for length in _STEM_BYTES)
    return [hashes.view(np.int64) for hashes in (words.hashes(), *stem_hashes)]


def _hash_phrases(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Hash each word together with the preceding word."""
    return hash_pairs(_lag_by_word(hashes, words), hashes)


def _lag_by_word(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the preceding word's value for each word, or `OTHER_TOKEN` at the start of a text."""
    lagged = np.append(OTHER_TOKEN, values)
    lagged[words.bounds] = OTHER_TOKEN
    return lagged[:-1]


def _count_features(
    batch: pa.RecordBatch, words: Words, word_indices: np.ndarray, hashes: np.ndarray
) -> list:
    """Return the distinct features at `word_indices`, with the total and toxic weight of the texts containing each."""
    encoded = pa.array(hashes[word_indices]).dictionary_encode()
    text_indices = np.repeat(np.arange(len(batch)), words.counts)[word_indices]
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | text_indices
    )
    occurrences = occurrences[run_start_mask(occurrences)]
    weights = batch["weight"].to_numpy(), batch["weight"].to_numpy() * batch[
        "toxic"
    ].to_numpy(False)
    return [
        encoded.dictionary,
        *(np.bincount(occurrences >> 32, w[occurrences & 0xFFFFFFFF]) for w in weights),
    ]


def _count_word_features(batch: pa.RecordBatch) -> list:
    words = tokenize_words(batch["text"])
    partial_counts = [
        _count_features(
            batch, words, np.flatnonzero(np.diff(words.edges) >= min_bytes), hashes
        )
        for hashes, min_bytes in zip(_hash_word_features(words), (0, *_STEM_BYTES))
    ]
    return [np.concatenate(column) for column in zip(*partial_counts)]


def _count_phrase_features(batch: pa.RecordBatch, sieve: Sieve | None = None) -> list:
    words = tokenize_words(batch["text"])
    phrases = _hash_phrases(words.hashes().view(np.int64), words)
    return _count_features(
        batch,
        words,
        sieve.passing(phrases) if sieve else np.arange(len(phrases)),
        phrases,
    )


def _aggregate_feature_counts(
    examples: DataFrame, count_fn: Callable[[pa.RecordBatch], list]
) -> DataFrame:
    """Sum the weights of all texts (`seen`) and of toxic texts (`toxic`) containing each feature (`token`)."""
    ddl = "token bigint, seen double, toxic double"
    batch_counts = map_text_batches(
        examples.select("text", "toxic", "weight"), count_fn, ddl
    )
    return batch_counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in ("seen", "toxic"))
    )
