import math
import random
import re

import numpy as np
import pytest

from shortfall.llm import language_id
from shortfall.llm.language_id import LanguageModel, codewords, decode, least_distance
from tests.llm.support import make_documents_df, random_words

# Synthetic languages, each with a different alphabet.
LANGUAGE_ALPHABETS = [
    "aabelmn",
    "aeiklst",
    "oourstz",
    "eéèlmnq",
    "aiuhkwy",
    "äeöchst",
    "аеиклмн",
    "日本語の文字",
]


def text(language: int, seed: int, words: int = 25) -> str:
    return " ".join(
        random_words(random.Random(seed), words, LANGUAGE_ALPHABETS[language])
    )


@pytest.mark.parametrize("languages", [2, 4, 8])
def test_identifies_unseen_texts_and_flags_ambiguous_ones(spark, languages):
    train_records = [
        (seed, text(seed % languages, seed), f"l{seed % languages}")
        for seed in range(40 * languages)
    ]
    train_df = spark.createDataFrame(
        [*train_records, (-1, "unlabelled", None), (-2, None, "l9")],
        ["doc_id", "text", "lang"],
    )
    model = language_id.train_language_model(train_df, calibration_docs=20 * languages)

    test_records = [
        (seed, text(seed % languages, seed, 8).upper()) for seed in range(1000, 1200)
    ]
    edge_cases = [(1, None), (2, "12 !? 📦"), (3, "ξένη γλώσσα")]
    predictions = {
        row.doc_id: row
        for row in language_id.identify_languages(
            make_documents_df(spark, test_records + edge_cases), model
        ).collect()
    }
    assert (
        np.mean(
            [
                predictions[seed].lang_pred == f"l{seed % languages}"
                for seed, _ in test_records
            ]
        )
        >= 0.99
    )
    assert np.mean([predictions[seed].ambiguous for seed, _ in test_records]) <= 0.05
    assert [predictions[1][1:3], predictions[2][1:3]] == [("und", 0.0)] * 2
    assert predictions[3].ambiguous and predictions[3].lang_pred in model.languages
    assert all(0 <= row.score <= 1 for row in predictions.values())


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_bit_errors(languages):
    codebook = codewords(languages)
    rng = np.random.default_rng(1)
    min_distance = least_distance(codebook)
    n_bits = codebook.shape[1]
    model = LanguageModel(
        list(range(languages)),
        codebook,
        None,
        None,
        np.full(codebook.shape, 1 / n_bits),
    )
    assert min_distance >= 4
    for language, codeword in enumerate(codebook):
        outputs = 5.0 * codeword
        outputs[rng.choice(n_bits, (min_distance - 1) // 2, replace=False)] *= -1
        assert decode(outputs, model, min_distance, 0.5)[0] == language
    ambiguous_outputs = 5.0 * (codebook[0] + codebook[1])
    assert decode(ambiguous_outputs, model, min_distance, 0.5)[-1]


def test_predictions_match_reference_and_ties_resolve_to_first_language(spark):
    rng = np.random.default_rng(2)
    codebook = codewords(4)
    weights = rng.normal(size=(2**17, 7)).astype(np.float32)
    reliability = rng.dirichlet(np.ones(7), 4)
    model = LanguageModel(
        list("abcd"), codebook, weights, rng.normal([20, 0], 1, (7, 2)), reliability
    )

    def predict_reference(text: str) -> tuple:
        normalized = (
            " " + " ".join(re.findall(r"[a-z\x80-\U0010ffff]+", text.lower())) + "   "
        ).encode()
        ngrams = [
            normalized[start : start + length]
            for start in range(len(normalized) - 3)
            for length in (2, 3, 4)
        ]
        feature_indices = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 15
            for ngram in ngrams
        ]
        margins = [
            sum(column) / (len(feature_indices) + 60)
            for column in weights[feature_indices].T.tolist()
        ]
        outputs = [
            slope * margin + intercept
            for margin, (slope, intercept) in zip(margins, model.scaling)
        ]
        losses = [
            sum(
                weight * math.log1p(math.exp(-bit * output))
                for weight, bit, output in zip(*language_params, outputs)
            )
            for language_params in zip(reliability, codebook)
        ]
        odds = [math.exp(-loss * 7 / 4) for loss in losses]
        return "abcd"[odds.index(max(odds))], pytest.approx(
            max(odds) / sum(odds), rel=1e-4
        )

    texts = [text(seed % 8, seed, 1 + seed**2).title() + ", 12!" for seed in range(60)]
    predictions = sorted(
        language_id.identify_languages(
            make_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert [row[1:3] for row in predictions] == list(map(predict_reference, texts))
    assert (
        decode(np.zeros(7), model._replace(reliability=np.full((4, 7), 1 / 7)), 4, 0.5)[
            0
        ]
        == "a"
    )
