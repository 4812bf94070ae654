"""End-to-end tests for the queries and the pipeline on sample, edge-case and empty tables."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollcall.llm import queries, queries_sql
from rollcall.storage.workspace import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, prose
from tests.support import assert_same_table, read_records, collect_sorted_rows, run_sql

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}

PER_DOCUMENT_JOBS = (
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.source_mixture,
)


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        schema = pa.schema(
            list((columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")).items())
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_jobs(spark, data_dir: str, jobs) -> list[pa.Table]:
    with ThreadPoolExecutor(5) as pool:
        return list(pool.map(lambda job: job(spark, data_dir).toArrow(), jobs))


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    """Write a corpus where documents 0-199 share a footer and every tenth has synthetic insults."""
    rng = random.Random(0)
    sources = ["a", "a", "b", None]
    texts = [
        f"{prose(rng, 150)}{' idiot loser' * (n % 10 == 0)}.\nA footer."
        for n in range(200)
    ]
    texts += [texts[1].upper(), texts[2], *EDGE_CASE_TEXTS, "a b c " * 3000 + "\nx\nx"]
    records = [
        (n, text, sources[n % 4], text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*records, records[3], (None, prose(rng, 80), "b", None)],
        labels=[(n, int(n % 10 == 0)) for n in range(150)] + [(None, None)],
        pages=[
            (1, None),
            (1, None),
            (None, "HTTP://X.Example.NET/en/?a"),
            (2, "x://poker.org/"),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "corpus_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(queries.quality_verdicts, queries_sql.TEXT_MEASURES, id="quality"),
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="urls"),
        pytest.param(
            queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES, id="lines"
        ),
    ],
)
def test_query_matches_reference_sql(request, spark, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, sql, ("documents", "pages"))
    assert_same_table(
        job(spark, data_dir).select(expected.column_names).toArrow(), expected
    )


def test_jobs_return_one_complete_row_per_edge_case_document(spark, corpus_dir):
    id_counts = Counter(row["doc_id"] for row in read_records(corpus_dir, "documents"))
    for result in run_jobs(spark, corpus_dir, PER_DOCUMENT_JOBS):
        computed_columns = set(result.column_names) - set(SCHEMAS["documents"])
        assert Counter(result["doc_id"].to_pylist()) == id_counts
        rows_with_id = result.filter(result["doc_id"].is_valid())
        assert [
            name for name in computed_columns if rows_with_id[name].null_count
        ] == []


def test_empty_tables_produce_no_rows(spark, tmp_path):
    other_jobs = queries.packed_pieces, queries.url_verdicts, queries.nearest_embeddings
    results = run_jobs(
        spark,
        write_corpus(tmp_path),
        (corpus_pipeline.run, *PER_DOCUMENT_JOBS, *other_jobs),
    )
    assert not any(result.num_rows for result in results)


def test_predictions_agree_with_sample_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    toxicity_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    quality_df = queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id")

    assert toxicity_df.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.95
    assert (
        quality_df.filter("NOT base_failed")
        .selectExpr("avg(int(int(kept) = quality))")
        .first()[0]
        >= 0.99
    )


def test_each_pipeline_stage_produces_expected_output(spark, corpus_dir):
    results = [queries.read(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    raw_ids, non_toxic_ids, cleaned_ids, deduplicated_ids, mixed_ids = (
        Counter(row.doc_id for row in df.collect()) for df in results[:5]
    )

    assert all(df.dtypes == results[0].dtypes for df in results[:5])
    assert sorted(raw_ids - non_toxic_ids) == list(range(0, 200, 10))
    assert cleaned_ids == non_toxic_ids
    assert (
        results[2].filter("text LIKE '%footer%' OR n_chars != length(text)").isEmpty()
    )
    assert sorted(cleaned_ids - deduplicated_ids) == [3, 200, 201, 203, 204]
    assert set(mixed_ids) <= set(deduplicated_ids) and set(mixed_ids.values()) == {1, 2}
    assert (
        Counter(
            doc_id
            for doc_id, in collect_sorted_rows(
                results[5].filter("piece = 0").select("doc_id")
            )
        )
        == mixed_ids
    )
