"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on non-toxic text.

A text's *evidence* is its per-word log-likelihood ratio, toxic over non-toxic. Toxic words are rare even in toxic
texts, so with a full vocabulary the sampling noise of other words would dominate. The vocabulary is therefore limited
to the `cues`. All other words map to a single out-of-vocabulary token and are equally likely under both models.

Many mild cues can add up to the same evidence as one insult while being far less indicative. Evidence is therefore
calibrated with a separate isotonic curve per *grade* (the strength of the text's strongest cue), fitted on the labelled
texts of that grade. A text without cues is never classified as toxic, regardless of the label distribution.

Counts cover all labelled texts, but each group of exact or near duplicates has the total weight of one text. Cues and
probabilities are sparse tables that grow with the corpus. A bounded number of the most frequent bigrams are broadcast,
and the rest are scored with joins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asinh,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from shortfall.llm.arrays import HashIndex, expand_runs, run_start_mask, splitmix64_mix
from shortfall.llm.corpus import (
    SkewAwareLookup,
    doc_key,
    prepare_lookup_table,
    map_text_batches,
    cache_per_worker,
    checkpoint_and_free_shuffle,
    broadcast_record,
    select_texts,
    exclude_by_doc_key,
)
from shortfall.llm.cues import (
    OTHER_TOKEN,
    Sieve,
    extract_cue_bigrams,
    hash_pairs,
    select_significant_cues,
    tokenize_words,
)
from shortfall.llm.kneser_ney import CLASSES, LanguageModels

THRESHOLD = 0.3
# Maximum score for a text without cues. Labelled sets often oversample toxic texts, so if the toxic rate among texts
# without cues exceeds this value, all odds are scaled down by the same factor.
NO_CUE_SCORE = THRESHOLD / 2
BROADCAST_BIGRAMS = 1_000_000

# A cue's grade is the log-odds that a text containing it is toxic, floored and clamped to this range.
_GRADE_RANGE = (-8, 2)
# Pseudo-count that smooths each level of a calibration curve towards the overall toxic rate of its grade.
_PRIOR_TEXTS = 2
# Evidence is calibrated on a scale that becomes logarithmic at this distance from the no-cue baseline.
_MIN_EVIDENCE = 1e-6
# Number of MinHashes used to detect near duplicates. Also the shingle size, in words.
_NUM_MINHASHES = 5
# Weights are multiples of this power of two, so their sums do not depend on summation order.
_MIN_WEIGHT = 2.0**-24


class ToxicityFeatures:
    """The cues, cue grades and both language models, fitted on examples with `text`, `toxic` and `weight`."""

    def __init__(
        self, examples: DataFrame, class_word_counts: list[float], discount: float
    ):
        cues = SkewAwareLookup(
            select_significant_cues(examples, sum(class_word_counts))
        )
        self._sieve = broadcast_record(examples, Sieve.of(cues))
        counts = checkpoint_and_free_shuffle(
            self._bigram_counts(examples, cues, class_word_counts)
        )
        self._languages = LanguageModels(counts, discount)
        self._cues = SkewAwareLookup(_grade_cues(cues, counts))

        is_neutral = (col("previous") == OTHER_TOKEN) & (col("token") == OTHER_TOKEN)
        ranked_bigrams = counts.orderBy(
            ~is_neutral, -col("ordinary") - col("toxic"), "previous", "token"
        )
        top_bigrams = self._with_grade_and_ratio(
            ranked_bigrams.limit(max(BROADCAST_BIGRAMS, 1))
        )
        previous, token, log_ratio, grade = (
            top_bigrams.select("previous", "token", "log_ratio", "grade")
            .toArrow()
            .columns
        )
        previous = previous.to_numpy()
        token = token.to_numpy()
        log_ratio = log_ratio.to_numpy()
        # Baseline log ratio: a non-cue word that follows another non-cue word.
        self.neutral = log_ratio[
            (previous == OTHER_TOKEN) & (token == OTHER_TOKEN)
        ].item()
        lookup_arrays = (
            hash_pairs(previous, token),
            log_ratio - self.neutral,
            grade.fill_null(_GRADE_RANGE[0]).to_numpy(),
        )
        self._frequent = cache_per_worker(
            examples, lambda keys, *values: (HashIndex(keys), *values), *lookup_arrays
        )

    def of(self, texts_df: DataFrame) -> DataFrame:
        """Return `grade`, `gain` over the no-cue baseline and its `level` for each `key` whose `text` has a cue."""
        get_prefilter = self._sieve
        get_frequent_bigrams = self._frequent

        def score_batch(batch: pa.RecordBatch) -> list:
            (index, gains, grades), words = get_frequent_bigrams(), tokenize_words(
                batch["text"]
            )
            row_idx, previous, token = extract_cue_bigrams(words, get_prefilter())
            match_idx = index.find(hash_pairs(previous, token))
            run_starts = np.flatnonzero(run_start_mask(row_idx))
            is_rare = match_idx < 0
            gain = np.add.reduceat(np.where(is_rare, 0, gains[match_idx]), run_starts)
            grade = np.maximum.reduceat(
                np.where(is_rare, _GRADE_RANGE[0] - 1, grades[match_idx]), run_starts
            )
            rare_bigrams = pa.StructArray.from_arrays(
                [previous[is_rare], token[is_rare]], ["previous", "token"]
            )
            rare_bigrams = pa.ListArray.from_arrays(
                np.searchsorted(
                    row_idx[is_rare], np.append(row_idx[run_starts], len(batch))
                ),
                rare_bigrams,
            )
            grade = pa.array(grade, mask=grade < _GRADE_RANGE[0])
            return [
                batch["key"].take(row_idx[run_starts]),
                words.counts[row_idx[run_starts]],
                gain,
                grade,
                rare_bigrams,
            ]

        rare_type = "array<struct<previous: bigint, token: bigint>>"
        key_type = texts_df.schema["key"].dataType.simpleString()
        schema = (
            f"key {key_type}, length bigint, gain double, grade int, rare {rare_type}"
        )
        partial_scores = checkpoint_and_free_shuffle(
            map_text_batches(texts_df.select("key", "text"), score_batch, schema)
        )
        rare_scores = self._with_grade_and_ratio(
            _mask_non_cue_tokens(
                partial_scores.select("key", inline("rare")), self._cues
            )
        )
        all_scores = partial_scores.drop("rare").union(
            rare_scores.select("key", lit(0), col("log_ratio") - self.neutral, "grade")
        )
        # Sum as decimals so the result does not depend on summation order.
        mean_gain = F.sum(col("gain").cast("decimal(28, 12)")).cast("double") / F.sum(
            "length"
        )
        features_df = (
            all_scores.groupBy("key")
            .agg(mean_gain.alias("gain"), F.max("grade").alias("grade"))
            .filter("grade IS NOT NULL")
        )
        return features_df.withColumn("level", asinh(col("gain") / _MIN_EVIDENCE))

    def _with_grade_and_ratio(self, bigrams: DataFrame) -> DataFrame:
        return self._cues.joined_to(self._languages.with_log_ratio(bigrams), ["token"])

    def _bigram_counts(
        self, examples: DataFrame, cues: SkewAwareLookup, class_word_counts: list[float]
    ) -> DataFrame:
        """Return the weighted count of each bigram per class."""
        get_prefilter = self._sieve

        def count_batch(batch: pa.RecordBatch) -> list:
            row_idx, previous, token = extract_cue_bigrams(
                tokenize_words(batch["text"]), get_prefilter()
            )
            _, first_idx, bigram_idx = np.unique(
                hash_pairs(previous, token), return_index=True, return_inverse=True
            )
            weight = batch["weight"].to_numpy()[row_idx]
            is_toxic = batch["toxic"].to_numpy(False)[row_idx]
            class_counts = (
                np.bincount(bigram_idx, weight * mask) for mask in (~is_toxic, is_toxic)
            )
            return [previous[first_idx], token[first_idx], *class_counts]

        schema = "previous bigint, token bigint, ordinary double, toxic double"
        sum_exprs = [F.sum(name).alias(name) for name in CLASSES]
        candidate_counts = checkpoint_and_free_shuffle(
            map_text_batches(examples, count_batch, schema)
            .groupBy("previous", "token")
            .agg(*sum_exprs)
        )
        # Each word not counted above is an (OTHER_TOKEN, OTHER_TOKEN) bigram.
        remainder_exprs = (
            expr(f"greatest({total}D - nvl(sum({name}), 0), 0)")
            for name, total in zip(CLASSES, class_word_counts)
        )
        counts = _mask_non_cue_tokens(candidate_counts, cues).union(
            candidate_counts.agg(lit(OTHER_TOKEN), lit(OTHER_TOKEN), *remainder_exprs)
        )
        # Add zero counts so that stems only seen inside a longer cue are still in the vocabulary.
        counts = counts.union(
            cues.rows.select(lit(OTHER_TOKEN), "token", lit(0), lit(0))
        )
        return counts.groupBy("previous", "token").agg(*sum_exprs)


@dataclass(frozen=True)
class Calibration:
    """Per-grade `curves` from evidence level to toxic probability, and `plain`, the probability without cues."""

    curves: dict[int, np.ndarray]
    plain: float

    @classmethod
    def fit(
        cls,
        histogram: list[tuple[int, float, float, float]],
        class_text_counts: list[float],
    ) -> "Calibration":
        """Fit the curves from histogram rows of (grade, level, toxic weight, total weight)."""
        rows_by_grade = {
            grade: sorted(row[1:] for row in histogram if row[0] == grade)
            for grade, *_ in histogram
        }
        no_cue_toxic = class_text_counts[1] - sum(row[2] for row in histogram)
        no_cue_total = sum(class_text_counts) - sum(row[3] for row in histogram)
        curves = {
            grade: _fit_isotonic_curve(rows, grade)
            for grade, rows in rows_by_grade.items()
        }
        return cls(curves, max(no_cue_toxic, 0) / (no_cue_total + 1))

    def scores(self, grades: np.ndarray, levels: np.ndarray) -> np.ndarray:
        probabilities = _grade_to_probability(grades)
        for grade, curve in self.curves.items():
            probabilities[grades == grade] = np.interp(levels[grades == grade], *curve)
        return self.scaled(probabilities)

    def scaled(self, probabilities):
        if self.plain <= NO_CUE_SCORE:
            return probabilities
        toxic_mass = probabilities * NO_CUE_SCORE / self.plain
        return toxic_mass / (
            toxic_mass + (1 - probabilities) * (1 - NO_CUE_SCORE) / (1 - self.plain)
        )


@dataclass(frozen=True)
class ToxicityModel:
    evidence: ToxicityFeatures
    calibration: Calibration


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, discount: float = 0.75
) -> ToxicityModel:
    """Train on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    Null labels and ids are ignored, and conflicting labels for an id resolve to toxic. Duplicate rows share the weight
    of one row, like any other duplicates. With no toxic examples every score is 0, and with no non-toxic examples
    nothing is classified as toxic.
    """
    examples = _build_weighted_examples(docs, labels)
    class_text_counts = [0.0, 0.0]
    class_word_counts = [0.0, 0.0]
    for is_toxic, *totals in (
        examples.groupBy("toxic")
        .agg(F.sum("weight"), expr("sum(weight * length)"))
        .collect()
    ):
        class_text_counts[is_toxic], class_word_counts[is_toxic] = totals
    featurizer = ToxicityFeatures(examples, class_word_counts, discount)

    features_df = featurizer.of(
        examples.select(struct("number", "toxic", "weight").alias("key"), "text")
    )
    histogram = features_df.groupBy("grade", F.round(col("level") * 4) / 4).agg(
        expr("sum(IF(key.toxic, key.weight, 0))"), F.sum("key.weight")
    )
    return ToxicityModel(
        featurizer, Calibration.fit(histogram.collect(), class_text_counts)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` in [0, 1], `predicted` (1 if score >= `threshold`) and per-word `log_ratio` per row.

    Null and empty texts get the same score as any other text without cues, at most `NO_CUE_SCORE`.
    """
    scored_df = docs.select("doc_id", doc_key().alias("key")).join(
        prepare_lookup_table(_score_docs_with_cues(docs, model)), "key", "left"
    )
    score = coalesce("score", lit(model.calibration.scaled(model.calibration.plain)))
    log_ratio = coalesce("gain", lit(0.0)) + model.evidence.neutral
    predicted = (score >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        score.alias("score"),
        predicted.alias("predicted"),
        log_ratio.alias("log_ratio"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    if threshold <= NO_CUE_SCORE:
        raise ValueError(f"a threshold of {NO_CUE_SCORE} or less could drop every text")
    toxic_df = _score_docs_with_cues(docs, model).filter(col("score") >= threshold)
    return exclude_by_doc_key(docs, toxic_df.withColumnRenamed("key", "doc_key"))


def _build_weighted_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows with `number`, `text`, `length`, `toxic` and `weight` (1 / near-duplicate count).

    Without weighting, every word of a heavily duplicated toxic text would look significant. Most of a text's MinHashes
    are shared with its near duplicates and no other text, so their median frequency estimates the duplicate count.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = prepare_lookup_table(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    schema = "text string, toxic boolean, length bigint, hashes array<bigint>"
    labelled_df = map_text_batches(
        select_texts(docs).join(doc_labels, "doc_id"), _compute_minhashes, schema
    )
    labelled_df = checkpoint_and_free_shuffle(
        labelled_df.withColumn("number", monotonically_increasing_id())
    )

    hashes = labelled_df.select("number", explode("hashes").alias("hash"))
    shared_hashes = SkewAwareLookup(
        hashes.groupBy("hash").count().filter("count > 1")
    ).joined_to(hashes, ["hash"], "inner")
    median_count = get(
        sort_array(collect_list("count"), asc=False), _NUM_MINHASHES // 2
    )
    duplicate_counts = prepare_lookup_table(
        shared_hashes.groupBy("number").agg(median_count.alias("copies")).dropna()
    )
    weight = ceil(1 / _MIN_WEIGHT / coalesce("copies", lit(1))) * _MIN_WEIGHT
    return labelled_df.join(duplicate_counts, "number", "left").select(
        "number", "text", "length", "toxic", weight.alias("weight")
    )


def _compute_minhashes(batch: pa.RecordBatch) -> list:
    """Compute MinHash signatures. Shingles wrap around the end of the text, so short texts have shingles too."""
    words = tokenize_words(batch["text"])
    word_hashes, (row_idx, position) = words.hashes(), expand_runs(words.counts)
    next_idx = np.where(
        position + 1 < words.counts[row_idx],
        np.arange(len(row_idx)) + 1,
        words.bounds[row_idx],
    )
    shingle_hashes = word_hashes
    minhashes = np.zeros((len(batch), _NUM_MINHASHES), np.uint64)
    for _ in range(_NUM_MINHASHES - 1):
        shingle_hashes = splitmix64_mix(shingle_hashes[next_idx]) + word_hashes
    for column in minhashes.T:
        shingle_hashes = splitmix64_mix(shingle_hashes)
        column[words.counts > 0] = np.minimum.reduceat(
            shingle_hashes, words.bounds[:-1][words.counts > 0]
        )
    signatures = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1) * _NUM_MINHASHES, minhashes.view(np.int64).ravel()
    )
    return [batch["text"], batch["toxic"], words.counts, signatures]


def _mask_non_cue_tokens(bigrams: DataFrame, cues: SkewAwareLookup) -> DataFrame:
    """Replace false positives from the `Sieve` prefilter with `OTHER_TOKEN`."""
    for name in ("previous", "token"):
        joined_df = cues.joined_to(bigrams, [name], token=name)
        is_cue = col("share").isNotNull()
        bigrams = joined_df.withColumn(
            name, when(is_cue, col(name)).otherwise(OTHER_TOKEN)
        ).select(bigrams.columns)
    return bigrams


def _grade_cues(cues: SkewAwareLookup, counts: DataFrame) -> DataFrame:
    """Add a `grade` to each cue from the counts of the words mapped to it, using `share` as a prior for low counts.

    A stem that is only significant because of a longer cue thus gets a low grade, unless it never occurs outside it.
    """
    token_counts = counts.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in CLASSES)
    )
    log_odds = "floor(ln((toxic + share) / (ordinary + 1 - share)))"
    grade_expr = f"int(least(greatest({log_odds}, {_GRADE_RANGE[0]}), {_GRADE_RANGE[1]})) AS grade"
    return cues.joined_to(token_counts, ["token"], "inner").selectExpr(
        "token", "share", grade_expr
    )


def _score_docs_with_cues(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `key`, `gain` and `score` for the documents that contain a cue."""
    calibration = model.calibration

    @arrow_udf("double")
    def score(grades: pa.Array, levels: pa.Array) -> pa.Array:
        return pa.array(calibration.scores(grades.to_numpy(), levels.to_numpy()))

    features_df = model.evidence.of(select_texts(docs, doc_key().alias("key")))
    return features_df.select("key", "gain", score("grade", "level").alias("score"))


def _grade_to_probability(grade):
    return 1 / (1 + np.exp(-0.5 - grade))


def _fit_isotonic_curve(
    histogram: list[tuple[float, float, float]], grade: int
) -> np.ndarray:
    """Return levels and probabilities fitted to sorted (level, toxic, total) rows by pooling adjacent violators."""
    _, grade_toxic, grade_total = np.sum(histogram, axis=0)
    prior = (grade_toxic + _grade_to_probability(grade)) / (grade_total + 1)

    def smoothed_rate(toxic: float, total: float) -> float:
        return (toxic + _PRIOR_TEXTS * prior) / (total + _PRIOR_TEXTS)

    pools = []
    for level, toxic, total in histogram:
        levels = [level]
        while pools and smoothed_rate(*pools[-1][1:]) >= smoothed_rate(toxic, total):
            prev_levels, prev_toxic, prev_total = pools.pop()
            levels, toxic, total = (
                prev_levels + levels,
                prev_toxic + toxic,
                prev_total + total,
            )
        pools.append((levels, toxic, total))
    return np.array(
        [
            (level, smoothed_rate(toxic, total))
            for levels, toxic, total in pools
            for level in levels
        ]
    ).T
