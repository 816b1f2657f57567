"""Test every operator and stage on nulls, empty and very long texts, duplicate rows, name collisions and empty tables."""

import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shortfall.llm import jobs
from tests.llm.support import random_words

LONG_TEXT = " ".join(random_words(random.Random(1), 330_000))
TWICE, NAMELESS, ONE, OTHER, QUOTE = (
    " ".join(random_words(random.Random(seed), 30)) for seed in range(2, 7)
)
RECORDS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, TWICE),
    (5, TWICE),
    (6, ONE),
    (6, OTHER),
    (None, NAMELESS),
    (None, QUOTE),
    (None, None),
    (-(2**63), "\x00 📦   é"),
    (2**63 - 2, TWICE),
]
# Input column names that collide with columns the operators create.
CONFLICTING_COLUMNS = """
    row doc_key hash content rank count shard slot size key weight slice group block score toxic verdict held_out lines
    language draw start length ids left component_id n_words with.dot number support steps a_ids decoded node task tile
""".split()
JOBS = [
    jobs.near_copy_groups,
    jobs.repeated_lines,
    jobs.document_languages,
    jobs.exact_copies,
    jobs.curve_shards,
    jobs.benchmark_overlap,
    jobs.secret_spans,
    jobs.repeated_passages,
    jobs.toxicity_scores,
    jobs.packed_pieces,
    jobs.token_round_trip,
    jobs.aligned_tokens,
]
STAGES = dict(corpus_pipeline.STAGES)


def tables() -> dict[str, pa.Table]:
    ids, texts = zip(*RECORDS)
    columns = {
        "doc_id": ids,
        "text": texts,
        "lang": [None if text == ONE else "xx" for text in texts],
        "source": [text and "web" for text in texts],
        "n_chars": [None if text is None else len(text) for text in texts],
        **{name: [name] * len(ids) for name in CONFLICTING_COLUMNS},
    }
    return {
        "documents": pa.table(columns),
        "labels": pa.table({"doc_id": [4, 5, 5, 6, None], "toxic": [0, 0, 0, None, 1]}),
        "benchmark": pa.table(
            {"item_id": [1, 2, None, None], "text": [None, "", QUOTE, QUOTE]}
        ),
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the jobs and stages concurrently, since query planning dominates their runtime on small tables."""
    sources = {name: tmp_path_factory.mktemp(name) for name in ("odd", "empty")}
    for name, table in tables().items():
        pq.write_table(table, sources["odd"] / f"{name}.parquet")
        pq.write_table(table[:0], sources["empty"] / f"{name}.parquet")

    def run_step(step, source) -> pa.Table:
        if step in STAGES:
            return STAGES[step](
                spark, jobs.read_documents(spark, source), source
            ).toArrow()
        return step(spark, source).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            (step, name): pool.submit(run_step, step, sources[name])
            for name in sources
            for step in [*STAGES, *JOBS]
        }
        yield lambda step, name="odd": futures[step, name].result()


def rows_for_doc_id(table: pa.Table, doc_id: int | None, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row[name] for name in columns)
        for row in table.to_pylist()
        if row["doc_id"] == doc_id
    )


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_result_per_input_row(results, job):
    doc_ids = [
        row["doc_id"] for row in results(job).to_pylist() if not row.get("start")
    ]
    assert Counter(doc_ids) == Counter(doc_id for doc_id, _ in RECORDS)


@pytest.mark.parametrize("step", [*JOBS, *STAGES])
def test_empty_input_returns_empty_result_with_same_schema(results, step):
    empty = results(step, "empty")
    populated = results(step)
    assert empty.num_rows == 0 and (empty.schema.names, empty.schema.types) == (
        populated.schema.names,
        populated.schema.types,
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("toxicity", []),
        (
            "exact_dedup",
            [(1, None), (2, ""), (None, None), (5, TWICE), (2**63 - 2, TWICE)],
        ),
        ("jaccard_join", [(5, TWICE), (2**63 - 2, TWICE)]),
        ("decontamination", [(None, QUOTE)]),
    ],
)
def test_filter_stage_returns_remaining_rows_unchanged(results, stage, dropped):
    output_rows = results(stage).to_pylist()
    input_rows = tables()["documents"].to_pylist()
    assert all(row in input_rows for row in output_rows)
    assert Counter((row["doc_id"], row["text"]) for row in output_rows) + Counter(
        dropped
    ) == Counter(RECORDS)


@pytest.mark.parametrize(
    "job, columns, of_null_text, of_long_text, of_repeated_row",
    [
        (
            jobs.near_copy_groups,
            ["n_shingles", "component_id"],
            (0, 1),
            (329_996, 4),
            [(26, 5)] * 2,
        ),
        (
            jobs.document_languages,
            ["lang_pred", "score"],
            ("und", 0),
            ("xx", 1),
            [("xx", 1)] * 2,
        ),
        (jobs.repeated_lines, ["n_lines", "n_removed"], (1, 0), (1, 0), [(1, 0)] * 2),
        (jobs.exact_copies, ["keep_id", "group_size"], (3, 4), (4, 1), [(5, 3)] * 2),
        (jobs.exact_copies, ["kept"], (False,), (True,), [(False,), (True,)]),
        (
            jobs.curve_shards,
            ["size"],
            (1,),
            (len(LONG_TEXT) + 1,),
            [(len(TWICE) + 1,)] * 2,
        ),
        (
            jobs.benchmark_overlap,
            ["n_words", "contaminated"],
            (0, False),
            (330_000, False),
            [(30, False)] * 2,
        ),
        (jobs.secret_spans, ["spans"], ("",), ("",), [("",)] * 2),
        (
            jobs.repeated_passages,
            ["n_words", "n_removed"],
            (0, 0),
            (330_000, 0),
            [(30, 0)] * 2,
        ),
        (jobs.toxicity_scores, ["score", "predicted"], (0, 0), (0, 0), [(0, 0)] * 2),
    ],
)
def test_edge_cases_match_documented_results(
    results, job, columns, of_null_text, of_long_text, of_repeated_row
):
    actual = [rows_for_doc_id(results(job), doc_id, *columns) for doc_id in (1, 4, 5)]
    assert actual == [[of_null_text], [of_long_text], of_repeated_row]


def test_rows_with_null_ids_are_evaluated_independently(results):
    assert rows_for_doc_id(
        results(jobs.benchmark_overlap), None, "n_words", "n_hit", "n_items"
    ) == [
        (0, 0, 0),
        (30, 0, 0),
        (30, 30, 1),
    ]
    assert (
        rows_for_doc_id(results(jobs.near_copy_groups), None, "component_id")
        == [(None,)] * 3
    )


def test_packing_assigns_each_token_a_unique_position(results):
    pieces = results(jobs.packed_pieces)
    assert rows_for_doc_id(pieces, 1, "length") == [(1,)]
    assert {sum(length for length, in rows_for_doc_id(pieces, 4, "length"))} == {
        n for n, in rows_for_doc_id(pieces, 4, "doc_tokens")
    }
    assert len(set(rows_for_doc_id(pieces, 5, "sequence_id", "offset"))) == 2


def test_tokens_round_trip_and_alignment_covers_text(results):
    decoded_hashes = Counter(
        (row["doc_id"], row["decoded_sha256"])
        for row in results(jobs.token_round_trip).to_pylist()
    )
    assert decoded_hashes == Counter(
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in RECORDS
    )
    aligned = results(jobs.aligned_tokens)
    null_rows, empty_rows, long_rows, duplicate_rows = (
        rows_for_doc_id(aligned, doc_id, *aligned.column_names[1:])
        for doc_id in (1, 2, 4, 5)
    )
    assert (
        null_rows == empty_rows == [(0, 0, 0, 0, 0, 0, "")]
        and duplicate_rows[0] == duplicate_rows[1]
    )
    [(n_a, n_b, n_groups, n_links, *_)] = long_rows
    assert n_links == n_a + n_b - n_groups and n_groups >= 330_000
