"""Language identification with error-correcting output codes.

Each language has a codeword. For every bit, a binary classifier on hashed byte n-grams separates the languages that have
the bit set from the rest. The predicted language is the one whose codeword has the lowest loss under the classifiers'
outputs, with each bit weighted by its measured reliability for that language (Escalera, Pujol and Radeva, "On the
Decoding Process in Ternary Error-Correcting Output Codes", 2010). This corrects a small number of bit errors.

N-grams are counted over all labelled texts. Only the scaling and reliability of each bit come from a bounded sample.
Model size depends only on the number of languages, and prediction requires no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from shortfall.llm.arrays import iter_bounded_batches
from shortfall.llm.corpus import (
    doc_key,
    map_text_batches,
    broadcast_record,
    select_texts,
)
from shortfall.llm.words import NOT_ALPHANUMERIC

UNDETERMINED = "und"
# Sanity limit: a column with more distinct values than this does not hold language labels.
MAX_LANGUAGES = 10_000

_HASH_BITS = 17
_NGRAM_BYTES = (2, 3, 4)
_CHUNK_BYTES = 1 << 14
_NON_LETTER_BYTES = NOT_ALPHANUMERIC + b"0123456789"
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))
# Pseudo-count of zero-weight n-grams added to every text, to avoid overconfidence on very short ones.
_NEUTRAL_NGRAMS = 60


class LanguageModel(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, each +1 or -1
    weights: np.ndarray  # n-gram hash buckets x bits
    scaling: np.ndarray  # bits x (slope, intercept)
    reliability: np.ndarray  # languages x bits; each row sums to 1


def train_language_model(
    labelled_docs: DataFrame, calibration_docs: int = 20_000
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows with a null language or no letters.

    Duplicate rows are counted once per occurrence.
    `calibration_docs` caps the sample, split equally across languages, that is used to calibrate and weight the bits.
    """
    rows = select_texts(labelled_docs, "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_stats = rows.groupBy("lang").agg(
        count("*").alias("docs"), F.sum(octet_length("text")).alias("bytes")
    )
    language_stats = language_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = [stats.lang for stats in language_stats]
    code = codewords(len(language_stats))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((2**_HASH_BITS, 0), np.float32),
            np.zeros((0, 2)),
            code,
        )

    rows = rows.withColumn(
        "language", array_position(lit(languages), col("lang")).cast("int") - 1
    )
    weights = _fit_bit_weights(
        rows, code, np.array([stats.bytes for stats in language_stats])
    )
    labels, margins = _sample_margins(
        rows, weights, [stats.docs for stats in language_stats], calibration_docs
    )
    scaling = np.array(
        [
            _fit_logistic(margin, target > 0)
            for margin, target in zip(margins.T, code[labels].T)
        ]
    )
    correct_counts = np.ones(code.shape)
    np.add.at(
        correct_counts,
        labels,
        (margins * scaling[:, 0] + scaling[:, 1]) * code[labels] > 0,
    )
    return LanguageModel(
        languages,
        code,
        weights,
        scaling,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (0 to 1), `runner_up`, `wrong_bits` and `ambiguous` for every row.

    A text is ambiguous if its score exceeds the runner-up's by less than `min_score_gap`, or if it has more bit errors
    than the code can correct. A text that is null or has no letters gets `und` with score 0, as does every text if the
    model is empty. Ties go to the language that sorts first.
    """
    get_model = broadcast_record(docs, model)
    min_distance = least_distance(model.codewords)

    def predict_batch(batch: pa.RecordBatch) -> list:
        model = get_model()
        logits = (
            _compute_margins(batch["text"], model.weights) * model.scaling[:, 0]
            + model.scaling[:, 1]
        )
        classifiable_mask = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
            False
        ) & bool(model.languages)
        predictions = [
            (
                decode(row_logits, model, min_distance, min_score_gap)
                if is_classifiable
                else (UNDETERMINED, 0.0, None, None, True)
            )
            for row_logits, is_classifiable in zip(logits, classifiable_mask)
        ]
        return [batch["doc_id"], *zip(*predictions)]

    schema = "doc_id bigint, lang_pred string, score double, runner_up string, wrong_bits int, ambiguous boolean"
    return map_text_batches(select_texts(docs), predict_batch, schema)


def codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or else the best of 20 random codes of logarithmic length."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, 8 * num_languages.bit_length()
    )
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(20)), key=least_distance
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    return min(
        (
            int((code[:row] != code[row]).sum(axis=1).min())
            for row in range(1, len(code))
        ),
        default=1,
    )


def decode(
    logits: np.ndarray, model: LanguageModel, min_distance: int, min_score_gap: float
) -> tuple:
    """Decode per-bit log-odds into (language, score, runner-up, bit error count, ambiguity flag)."""
    losses = (model.reliability * np.logaddexp(0, -model.codewords * logits)).sum(
        axis=1
    )
    # The `min_distance` bits separating two codewords all come from the same text, so count them as one observation.
    odds = np.exp((losses.min() - losses) * len(logits) / min_distance)
    scores = odds / odds.sum()
    best, *runner_up = np.argsort(losses, kind="stable")[:2]
    wrong_bits = int((model.codewords[best] * logits <= 0).sum())
    ambiguous = bool(
        scores[best] - scores[runner_up].sum() < min_score_gap
        or 2 * wrong_bits >= min_distance
    )
    return (
        model.languages[best],
        scores[best],
        model.languages[runner_up[0]] if runner_up else None,
        wrong_bits,
        ambiguous,
    )


def _iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed byte n-grams of the text's letters in bounded-size chunks."""
    letters = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
        + b"   "
    )
    byte_windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    masks = np.array([[256**length - 1] for length in _NGRAM_BYTES], np.uint32)
    for start in range(0, len(byte_windows), _CHUNK_BYTES):
        ngrams = byte_windows[start : start + _CHUNK_BYTES].copy() & masks
        yield (ngrams.ravel() * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight for each text and bit."""
    margins = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(_CHUNK_BYTES * len(_NGRAM_BYTES), np.float32)
    for margin, text in zip(margins, texts.to_pylist()):
        num_ngrams = _NEUTRAL_NGRAMS
        for buckets in _iter_ngram_hashes(text):
            margin += ones[: len(buckets)] @ weights.take(buckets, axis=0)
            num_ngrams += len(buckets)
        margin /= num_ngrams
    return margins


def _fit_bit_weights(
    rows: DataFrame, code: np.ndarray, language_bytes: np.ndarray
) -> np.ndarray:
    """Fit naive Bayes weights per bit: the log ratio of each n-gram's frequency in the positive and negative class.

    Languages within a class are weighted equally, regardless of how much text each has.
    """
    class_masks = np.hstack([code > 0, code < 0])
    language_weights = class_masks / class_masks.sum(axis=0) / language_bytes[:, None]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2**_HASH_BITS, language_weights.shape[1]))
        for batch in iter_bounded_batches(batches):
            for language in pc.unique(batch["language"]).to_pylist():
                texts = (
                    batch["text"]
                    .filter(pc.equal(batch["language"], language))
                    .to_pylist()
                )
                counts = np.bincount(
                    np.concatenate(
                        [
                            buckets
                            for text in texts
                            for buckets in _iter_ngram_hashes(text)
                        ]
                    )
                )
                seen = np.flatnonzero(counts)
                totals[seen] += counts[seen, None] * language_weights[language]
        seen = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch([seen, *totals[seen].T], ["cell", *class_columns])

    class_columns = [
        f"side_{class_idx}" for class_idx in range(language_weights.shape[1])
    ]
    partial_counts = rows.mapInArrow(
        count_ngrams,
        ", ".join(["cell bigint", *(f"{name} double" for name in class_columns)]),
    )
    buckets, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell")
        .sum(*class_columns)
        .toArrow()
        .columns
    )
    # Apply the same smoothing to both classes so that unseen n-grams get zero weight.
    frequencies = np.full(
        (2**_HASH_BITS, len(class_columns)), 0.5 / np.median(language_bytes)
    )
    frequencies[buckets] += np.stack(sums, axis=1)
    return np.subtract(*np.hsplit(np.log(frequencies), 2)).astype(np.float32)


def _sample_margins(
    rows: DataFrame, weights: np.ndarray, language_docs: list[int], max_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language labels and margins of up to `max_samples` texts, sampled by hash."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(weights)
    strides = [
        -(-num_docs * len(language_docs) // max_samples) for num_docs in language_docs
    ]
    sampled = rows.withColumn("draw", xxhash64(doc_key())).filter(
        col("draw") % lit(strides)[col("language")] == 0
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["draw"],
            batch["language"],
            _compute_margins(batch["text"], broadcast_weights.value).tolist(),
        ]

    scored = map_text_batches(
        sampled, score_batch, "draw bigint, language int, margins array<double>"
    )
    sample = scored.orderBy("draw", "language").limit(max_samples).toArrow()
    return sample["language"].to_numpy(), pc.list_flatten(
        sample["margins"]
    ).to_numpy().reshape(-1, weights.shape[1])


def _fit_logistic(margins: np.ndarray, is_set: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map a margin to log-odds, by Newton's method with a weak prior around (1, 0)."""
    features = np.stack([margins, np.ones(len(margins))], axis=1)
    prior = np.array([1.0, 0.0])
    l2_penalty = 0.05
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probs - is_set) + l2_penalty * (coefficients - prior)
        )
    return coefficients
