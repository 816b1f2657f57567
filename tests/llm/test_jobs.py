"""Test the jobs and pipeline on a generated corpus against equivalent DuckDB SQL, held-out labels, and each other."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from shortfall.jobs import get_equivalent_sql
from shortfall.llm import jobs

JOBS_WITH_SQL = [
    jobs.near_copy_groups,
    jobs.exact_copies,
    jobs.benchmark_overlap,
    jobs.repeated_passages,
    jobs.embedding_clusters,
]


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def stages(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def results(spark, source, data_dir, stages):
    args_by_job = {
        corpus_pipeline.run: [source, stages],
        jobs.toxicity_scores: [data_dir / "sf0.1"],
        **dict.fromkeys([*JOBS_WITH_SQL, jobs.document_languages], [source]),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, *args_by_job[job]).toArrow(), job)
            for job in args_by_job
        }
        yield lambda job: futures[job].result()


def run_duckdb_query(
    source, query: str, documents_path=None, result=None
) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{documents_path or f'{source}/documents.parquet'}'"
        )
        for name in ("labels", "benchmark", "embeddings"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        if result is not None:
            connection.register("result", result)
        return sorted(connection.sql(query).fetchall())


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(source, results, job):
    assert run_duckdb_query(
        source, "FROM result", result=results(job)
    ) == run_duckdb_query(source, get_equivalent_sql(job))


def test_held_out_language_accuracy(source, results):
    accuracy_sql = "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert (
        run_duckdb_query(source, accuracy_sql, result=results(jobs.document_languages))[
            0
        ][0]
        >= 0.98
    )


def test_held_out_toxicity_precision_and_recall(data_dir, results):
    metrics_sql = """
        SELECT avg(toxic) FILTER (predicted = 1), avg(predicted) FILTER (toxic = 1)
        FROM result JOIN labels USING (doc_id) WHERE held_out
    """
    [(precision, recall)] = run_duckdb_query(
        data_dir / "sf0.1", metrics_sql, result=results(jobs.toxicity_scores)
    )
    assert precision >= 0.95 and recall >= 0.9


@pytest.mark.parametrize(
    "before, stage, job, stays",
    [
        ("toxicity", "exact_dedup", jobs.exact_copies, "kept"),
        ("exact_dedup", "jaccard_join", jobs.near_copy_groups, "doc_id = component_id"),
        ("jaccard_join", "decontamination", jobs.benchmark_overlap, "NOT contaminated"),
    ],
)
def test_stage_output_matches_sql_filter_on_its_input(
    source, stages, results, before, stage, job, stays
):
    results(corpus_pipeline.run)
    input_path = stages / before / "*.parquet"
    filter_sql = f"FROM documents SEMI JOIN (FROM ({get_equivalent_sql(job)}) WHERE {stays}) USING (doc_id)"
    expected = run_duckdb_query(source, filter_sql, input_path)
    assert (
        run_duckdb_query(source, "FROM documents", stages / stage / "*.parquet")
        == expected
    )
    assert (
        0 < len(expected) < len(run_duckdb_query(source, "FROM documents", input_path))
    )


def test_pipeline_packs_all_documents_that_pass_filters(source, stages, results):
    packed_ids = run_duckdb_query(
        source,
        "SELECT doc_id FROM result WHERE start = 0",
        result=results(corpus_pipeline.run),
    )
    assert packed_ids == run_duckdb_query(
        source, "SELECT doc_id FROM documents", stages / "decontamination" / "*.parquet"
    )
    label_counts_sql = "SELECT toxic, count(*) FROM documents JOIN labels USING (doc_id) GROUP BY toxic"
    input_counts = dict(run_duckdb_query(source, label_counts_sql))
    output_counts = dict(
        run_duckdb_query(source, label_counts_sql, stages / "toxicity" / "*.parquet")
    )
    assert (
        output_counts[0] >= 0.99 * input_counts[0]
        and output_counts.get(1, 0) <= 0.4 * input_counts[1]
    )
