from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from shortfall.llm import sharding
from shortfall.llm.sharding import assign_shards, hilbert_index, write_shards


@pytest.fixture
def docs(spread_spark):
    """Build a skewed corpus in which a third of the rows have identical text and metadata."""
    return spread_spark.range(3001, numPartitions=5).selectExpr(
        "id AS doc_id",
        "repeat('é', IF(id % 3 = 0, 9, int(pmod(hash(id), 300)))) AS text",
        "IF(id % 3 = 0, 'l0', nullif(concat('l', pmod(hash(id, 1), 8)), 'l7')) AS lang",
        "IF(id % 3 = 0, 's0', concat('s', pmod(hash(id, 2), 10))) AS source",
        "length(text) AS n_chars",
        "'mine' AS shard",
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    curve_indices = hilbert_index(cells.T, bits)
    assert sorted(curve_indices) == list(range(len(cells)))
    assert (
        abs(np.diff(cells[np.argsort(curve_indices)], axis=0)).sum(axis=1) == 1
    ).all()


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_contiguous_curve_ranges_without_task_skew(docs, balance):
    assigned_df = assign_shards(docs, 7, balance=balance).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(assigned_df.collect(), key=lambda row: (row.shard, row.slot))
    shard_counts = Counter(row.shard for row in rows)
    assert sorted(row.row.doc_id for row in rows) == list(range(3001))
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot) for shard in range(7) for slot in range(shard_counts[shard])
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 500

    weights = np.array([row.size if balance == "bytes" else 1 for row in rows])
    shard_totals = np.bincount([row.shard for row in rows], weights)
    assert abs(shard_totals - shard_totals.mean()).max() < weights.max()


def test_assignments_match_reference_sort_and_task_count_scales_with_text_size(
    docs, monkeypatch
):
    monkeypatch.setattr(sharding, "TASK_BYTES", 50_000)
    rows = sorted(
        assign_shards(docs, 7, bits=4)
        .withColumn("task", spark_partition_id())
        .collect()
    )

    def quantize_column(column: str) -> list[int]:
        values = sorted(row.row[column] for row in rows if row.row[column] is not None)
        lower_bounds = sorted(
            {
                bisect_left(values, value) * 15 // len(values): value
                for value in reversed(values)
            }.values()
        )
        ranks = (
            (
                0
                if row.row[column] is None
                else bisect_right(lower_bounds, row.row[column])
            )
            for row in rows
        )
        return [rank * 16 // (len(lower_bounds) + 1) for rank in ranks]

    expected_indices = hilbert_index(
        np.array([quantize_column(column) for column in ("lang", "source", "n_chars")]),
        4,
    ).tolist()
    assert (
        [row.curve_index for row in rows]
        == expected_indices
        == sorted(expected_indices)
    )
    assert [row.shard for row in rows] == [
        position * 7 // len(rows) for position in range(len(rows))
    ]
    assert (
        len({row.task for row in rows})
        == sum(row.size for row in rows) // 50_000 + 1
        > 8
    )


def test_assignments_do_not_depend_on_partitioning(spread_spark, docs):
    expected = sorted(
        assign_shards(docs).select("row.doc_id", "shard", "slot").collect()
    )
    spread_spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        sorted(
            assign_shards(docs.coalesce(2))
            .select("row.doc_id", "shard", "slot")
            .collect()
        )
        == expected
    )


def test_layout_enables_file_skipping_on_every_dimension(docs, tmp_path):
    write_shards(
        assign_shards(docs.filter("doc_id % 3 > 0")),
        str(tmp_path / "shards"),
        rows_per_file=32,
    )
    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in tmp_path.glob("shards/shard=*/part-*")
    ]
    assert sum(len(file["text"]) for file in files) == 2000
    assert all(
        file["slot"] == sorted(file["slot"]) and set(file["shard_"]) == {"mine"}
        for file in files
    )
    for column, filter_value in [("lang", "l2"), ("source", "s6"), ("n_chars", 100)]:
        values_per_file = [
            [value for value in file[column] if value is not None] for file in files
        ]
        assert sum(
            min(values) <= filter_value <= max(values)
            for values in values_per_file
            if values
        ) < 0.5 * len(files)
