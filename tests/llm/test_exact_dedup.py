import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, spark_partition_id

from shortfall.llm import exact_dedup
from tests.llm.support import row_multiset, make_documents_df, split_on_whitespace

RECORDS = [
    (5, "a b"),
    (3, "ab"),
    (9, "a\t\vb"),
    (7, " a\rb"),
    (1, "a b"),
    (2, "AB"),
    (4, None),
    (6, ""),
]
EXPECTED_ROWS = [
    (5, 7, 4),
    (3, 7, 4),
    (9, 7, 4),
    (7, 7, 4),
    (1, 1, 1),
    (2, 2, 1),
    (4, 4, 2),
    (6, 4, 2),
]


@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(
    spark, monkeypatch, all_hashes_collide
):
    if all_hashes_collide:
        monkeypatch.setattr(
            exact_dedup, "content_hash", lambda content: length(content) * 0
        )
    docs = make_documents_df(spark, RECORDS)
    expected = Counter((*row, row[0] == row[1]) for row in EXPECTED_ROWS)
    assert (
        row_multiset(exact_dedup.find_exact_duplicates(docs).drop("text_sha256"))
        == expected
    )
    assert row_multiset(exact_dedup.drop_exact_duplicates(docs)) == Counter(
        row for row in RECORDS if row[0] in (7, 1, 2, 4)
    )


def test_duplicate_groups_match_reference_on_random_texts(spark):
    rng, groups = random.Random(1), defaultdict(list)
    texts = [
        "".join(rng.choices("a📦\xa0 \t\n", k=rng.randint(0, 7))) for _ in range(400)
    ]
    records = list(zip(rng.sample(range(999), 400), texts))
    for doc_id, text in records:
        groups["".join(split_on_whitespace(text))].append((-len(text), doc_id))
    assert row_multiset(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, records))
    ) == Counter(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


def test_skewed_group_is_split_across_partitions_without_python_udfs(
    spread_spark, monkeypatch, capsys
):
    monkeypatch.setattr(exact_dedup, "PART_ROWS", 50)
    docs = spread_spark.range(6000, numPartitions=6).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    result = exact_dedup.find_exact_duplicates(docs)
    result.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Arrow", "Pandas")
    )
    hot_key_rows = [
        row
        for row in result.withColumn("task", spark_partition_id()).collect()
        if row.group_size == 2000
    ]
    assert [row.doc_id for row in hot_key_rows if row.kept] == [1] and {
        row.keep_id for row in hot_key_rows
    } == {1}
    assert max(Counter(row.task for row in hot_key_rows).values()) < 700
