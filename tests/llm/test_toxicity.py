import random

import numpy as np
import pyarrow as pa
import pytest

from shortfall.llm import cues, toxicity
from shortfall.llm.kneser_ney import LanguageModels
from shortfall.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from shortfall.operators import skew
from tests.llm.support import make_documents_df, random_words

# Synthetic insults used as test data.
INSULTS = ["grrwump", "zzkrax", "vexyq"]
VOCABULARY = random_words(random.Random(0), 400)


def text(seed: int, insult: str = "", words: int = 150) -> str:
    rng = random.Random(seed)
    tokens = rng.choices(VOCABULARY, k=words)
    tokens.insert(rng.randint(0, words), insult)
    return " ".join(tokens)


def kneser_ney_probabilities(counts: np.ndarray, discount: float) -> np.ndarray:
    """Compute P(token | previous token) per class from bigram counts indexed by [class, previous token, token]."""

    def interpolate(ngram_counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
        discounted = np.maximum(ngram_counts - discount, 0) / np.maximum(
            ngram_counts.sum(axis=-1, keepdims=True), 1
        )
        return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order

    continuations = (counts > 0).sum(axis=1, keepdims=True)
    shared_probs = interpolate(
        (counts.sum(axis=0) > 0).sum(axis=0), 1 / counts.shape[-1]
    )
    return interpolate(counts, interpolate(continuations, shared_probs))


def train_model(
    spark, examples: list[tuple[str | None, bool]]
) -> toxicity.ToxicityModel:
    texts, labels = zip(*examples)
    labels_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(labels)), "toxic": labels})
    )
    return train_toxicity_model(make_documents_df(spark, enumerate(texts)), labels_df)


@pytest.fixture(scope="module")
def model(spark):
    """Train on texts where one in seven has an insult, plus 200 duplicates of a toxic text with a unique benign word."""
    examples = [
        (seed, text(seed, INSULTS[seed % 3] * (seed % 7 == 0)), int(seed % 7 == 0))
        for seed in range(1400)
    ]
    examples += [(doc_id, text(-1, "daisy grrwump"), 1) for doc_id in range(2000, 2200)]
    labelled_df = spark.createDataFrame(examples, ["doc_id", "text", "toxic"])
    return train_toxicity_model(labelled_df.drop("toxic"), labelled_df.drop("text"))


def test_detects_single_insult_in_unseen_texts_of_any_length(spark, model):
    insults = [*INSULTS, "GRRWUMP!", "zzkraxish"]
    toxic = [
        text(5000 + words, insult, words)
        for insult in insults
        for words in (0, 30, 5000)
    ]
    benign = [
        None,
        "",
        "daisy",
        "never seen before",
        *(text(seed, words=seed % 900) for seed in range(6000, 6040)),
    ]
    docs_df = make_documents_df(spark, enumerate(toxic + benign))
    scored = sorted(score_toxicity(docs_df, model).collect())
    assert [row.predicted for row in scored] == [1] * len(toxic) + [0] * len(benign)
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.text for row in sorted(drop_toxic(docs_df, model).collect())] == benign


def test_kneser_ney_matches_hand_computed_values():
    counts = np.array([[[3, 0], [0, 0]], [[2, 1], [1, 0]]], float)
    ordinary, toxic = kneser_ney_probabilities(counts, discount=0.5)
    # Token 1 ends one of the three bigram types across both classes and never occurs in the ordinary class.
    assert ordinary[0, 1] == pytest.approx(0.5 / 3 * 0.5 * (1 / 3))
    assert toxic[0, 1] == pytest.approx(0.5 / 3 + 1 / 3 * (0.5 / 3 + 1 / 3 * (1 / 3)))
    assert np.allclose(ordinary.sum(axis=1), 1) and np.allclose(toxic.sum(axis=1), 1)


def predict_labels(
    spark, toxic: list[str], ordinary: list[str], unseen: list[str]
) -> list[int]:
    model = train_model(
        spark, [*((doc, True) for doc in toxic), *((doc, False) for doc in ordinary)]
    )
    return [
        row.predicted
        for row in sorted(
            score_toxicity(make_documents_df(spark, enumerate(unseen)), model).collect()
        )
    ]


def test_learns_thousands_of_insults_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(cues, "_SIEVE_CELLS", (1, 1))
    # Synthetic insults used as test data.
    insults = [
        "".join(random.Random(seed).choices("cfghjkpqvwxyz", k=9))
        for seed in range(2000)
    ]
    toxic = [text(seed, insult, 5) for seed, insult in enumerate(insults * 24)]
    ordinary = [text(-seed, words=30) for seed in range(100_000, 160_000)]
    unseen = [
        text(200_000 + seed, insult, 5)
        for seed, insult in enumerate(insults + [""] * 100)
    ]
    assert (
        predict_labels(spark, toxic, ordinary, unseen) == [1] * len(insults) + [0] * 100
    )


def test_sparse_models_match_dense_models_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    counts = np.random.default_rng(1).poisson(0.5, (2, 9, 9))
    counts[0, 3] = counts[:, 4] = counts[1, :, 5] = 0
    bigrams = [
        (previous, token, *counts[:, previous, token].tolist())
        for previous, token in np.ndindex(9, 9)
    ]
    bigrams = spark.createDataFrame(bigrams, ["previous", "token", "ordinary", "toxic"])
    language_models = LanguageModels(bigrams.filter("ordinary + toxic > 0"), 0.75)
    ratios = sorted(
        language_models.with_log_ratio(bigrams.select("previous", "token")).collect()
    )
    ordinary, toxic = kneser_ney_probabilities(counts, 0.75)
    assert [row.log_ratio for row in ratios] == pytest.approx(
        np.log(toxic / ordinary).ravel()
    )


def test_learns_phrases_of_ordinary_words_and_insults_in_fixed_context(spark):
    # Synthetic insults used as test data.
    first, second, before, after = VOCABULARY[:4]
    insults = [f"{first} {second}", f"{before} grrwump", f"{before} zzkrax {after}"]
    toxic = [text(seed, insult, 30) for seed, insult in enumerate(insults * 60)]
    ordinary = [text(seed, words=30) for seed in range(1000, 2200)]
    benign = [first, second, f"{second} {first}", f"{before} {after}"]
    unseen = [
        text(5000 + seed, phrase, 30) for seed, phrase in enumerate(insults + benign)
    ]
    assert predict_labels(spark, toxic, ordinary, unseen) == [1] * len(insults) + [
        0
    ] * len(benign)


@pytest.mark.parametrize(
    "with_word, toxic_with, toxic_without",
    [(5000, 0.9, 0.1), (1000, 0.6, 0.05), (5000, 0.9, 0.5)],
)
def test_drops_only_toxic_texts_when_trained_on_noisy_labels(
    spark, with_word, toxic_with, toxic_without
):
    rng = random.Random(1)
    specs = [("grrwump", toxic_with)] * with_word + [("", toxic_without)] * (
        10_000 - with_word
    )
    model = train_model(
        spark,
        [
            (text(n, word, 20), rng.random() < p_toxic)
            for n, (word, p_toxic) in enumerate(specs)
        ],
    )
    benign = [None, "", *(text(seed, words=20) for seed in range(20_000, 20_200))]
    docs_df = make_documents_df(
        spark,
        enumerate(
            [*benign, *(text(seed, "grrwump", 20) for seed in range(30_000, 30_200))]
        ),
    )
    assert [row.text for row in sorted(drop_toxic(docs_df, model).collect())] == benign


def test_log_ratios_match_dense_models_trained_on_same_texts(spark, monkeypatch):
    """Most bigrams are not broadcast, and many bigrams in the unseen texts are absent from the training data."""
    monkeypatch.setattr(toxicity, "BROADCAST_BIGRAMS", 3)
    # Synthetic insults, too short to have stems. All other words occur only once.
    rng = random.Random(1)
    insults = ["grr", "zzk", "vxq"]

    def sample_tokens(insult_rate: float) -> list[int]:
        return [
            rng.randint(1, 3) * (rng.random() < insult_rate)
            for _ in range(rng.randint(8, 40))
        ]

    def to_text(tokens: list[int]) -> str:
        return " ".join(
            insults[token - 1] if token else f"{rng.getrandbits(64):x}"
            for token in tokens
        )

    examples = [
        (sample_tokens(0.04 if i % 4 == 0 else 0.002), i % 4 == 0) for i in range(600)
    ]
    counts = np.zeros((2, 4, 4))
    for tokens, is_toxic in examples:
        np.add.at(counts[int(is_toxic)], ([0, *tokens[:-1]], tokens), 1)
    ordinary, toxic = kneser_ney_probabilities(counts, 0.75)
    unseen = [sample_tokens(insult_rate) for insult_rate in (0, 0.05, 0.5) * 10]
    model = train_model(
        spark, [(to_text(tokens), is_toxic) for tokens, is_toxic in examples]
    )
    scored = sorted(
        score_toxicity(
            make_documents_df(spark, enumerate(map(to_text, unseen))), model
        ).collect()
    )
    expected = [
        np.log(toxic / ordinary)[[0, *tokens[:-1]], tokens].mean() for tokens in unseen
    ]
    assert [row.log_ratio for row in scored] == pytest.approx(expected)
