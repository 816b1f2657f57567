"""Results must not change when shuffle output is lost and tasks are recomputed."""

import random
from functools import partial

import pytest

from shortfall.llm.jaccard_join import near_duplicate_groups
from shortfall.llm.line_dedup import remove_repeated_lines
from shortfall.llm.packing import pack_documents
from shortfall.llm.sharding import assign_shards
from shortfall.llm.substring_dedup import remove_repeated_passages
from shortfall.llm.token_alignment import align_tokens, count_token_pairs
from shortfall.llm.toxicity import score_toxicity, train_toxicity_model
from shortfall.operators import skew
from tests.llm.support import make_documents_df, random_words


def toxicity_scores(docs):
    # "grrwump" is a synthetic toxic term used only for testing.
    labelled_df = docs.selectExpr(
        "doc_id",
        "doc_id % 4 = 0 AS toxic",
        "concat(IF(toxic, 'grrwump ', ''), text) AS text",
    )
    return score_toxicity(labelled_df, train_toxicity_model(labelled_df, labelled_df))


OPERATORS = {
    "jaccard_join": near_duplicate_groups,
    "line_dedup": remove_repeated_lines,
    "toxicity": toxicity_scores,
    "token_alignment": lambda docs: count_token_pairs(align_tokens(docs)),
    "packing": partial(pack_documents, capacity=64, group_bytes=4000),
    "sharding": partial(assign_shards, dimensions=["doc_id", "text"], bits=2),
    "substring_dedup": partial(
        remove_repeated_passages, window=5, block_bytes=2000, sketch_bits=12, fan_out=2
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_losing_all_shuffle_output_mid_read(
    spread_spark, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    records = [
        (doc_id, " ".join(random_words(random.Random(doc_id % 40), 10 + doc_id % 50)))
        for doc_id in range(120)
    ]
    result_df = OPERATORS[name](make_documents_df(spread_spark, records))
    expected, actual = result_df.collect(), []
    spark_env = spread_spark.sparkContext._jsc.sc().env()
    # Partitions are fetched one at a time, so the later ones come from recomputed tasks.
    for row in result_df.select("*").toLocalIterator():
        actual.append(row)
        if len(actual) == len(expected) // 3:
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
    assert sorted(actual) == sorted(expected)
