"""Tests for the named queries and the pipeline on sample, edge-case and empty tables."""

import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from stallhouse.llm import queries
from stallhouse.llm.corpus import read_table
from stallhouse.llm.frames import stored
from tests.comparing import assert_rows, assert_same_rows, assert_scalable
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.stopping import simulate_executor_loss

EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "pages": [(row[0], row[3], row[1]) for row in EDGE_CASE_DOCUMENTS],
    "labels": [(1, 1), (2, 0), (None, 1), (4, None), (7, 1), (7, 1)],
    "benchmark": [(None, None), (1, generate_text("twice", 30))],
}
QUERIES = (
    "url_verdicts backoff_scores archived_pages shard_manifest source_mix simhash_groups "
    "toxicity_scores quality_verdicts benchmark_leaks document_languages"
).split()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    blank_tables = {
        name: [(1, None), (2, None)] for name in ("documents", "pages", "benchmark")
    }
    return {
        len(EDGE_CASE_DOCUMENTS): write_corpus(
            tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES
        ),
        2: write_corpus(
            tmp_path_factory.mktemp("blank"), labels=[(1, 0), (2, 1)], **blank_tables
        ),
        0: write_corpus(tmp_path_factory.mktemp("empty")),
    }


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("rows", [len(EDGE_CASE_DOCUMENTS), 2, 0])
def test_query_preserves_row_count(spark, folders, side_by_side, rows, name):
    @side_by_side
    def check(rows, name):
        result_df = getattr(queries, name)(spark, folders[rows])
        assert_scalable(result_df)
        assert len(result_df.collect()) == rows


@pytest.mark.parametrize("rows", [len(EDGE_CASE_DOCUMENTS), 2, 0])
def test_every_stage_handles_edge_case_rows(spark, folders, side_by_side, rows):
    @side_by_side
    def check(rows):
        docs_df = with_conflicting_columns(
            read_table(spark, folders[rows], "documents")
        )
        for name, stage in corpus_pipeline.STAGES:
            result_df = stored(stage(spark, docs_df, folders[rows]), name)
            assert result_df.drop("shard", "slot").dtypes == docs_df.dtypes
            assert set(result_df.drop("shard", "slot").collect()) <= set(
                docs_df.collect()
            )


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.url_verdicts, queries.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL, id="quality"
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    corpus_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        result_df = query(spark, str(corpus_dir))
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_shard_manifest_records_text_sizes_and_checksums(spark, folders):
    texts = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_DOCUMENTS]
    manifest_df = queries.shard_manifest(spark, folders[len(EDGE_CASE_DOCUMENTS)])
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_rows(manifest_df, "doc_id size text_crc32", expected)


def test_pipeline_keeps_only_clean_documents_despite_executor_loss(
    spark, tmp_path, monkeypatch
):
    item = generate_text("item", 25)
    clean_rows = [
        (doc_id, generate_text(doc_id, 600), "en", "ab"[doc_id % 2])
        for doc_id in range(40)
    ]
    rejected_rows = [
        (40, "too short", "en", "a"),
        (41, clean_rows[0][1].upper(), "en", "b"),
        (42, clean_rows[1][1] + " more", "en", "b"),
        (43, f"{generate_text(43, 300)} {item} {generate_text(44, 300)}", "en", "a"),
        clean_rows[2],
    ]

    def store_after_executor_loss(df, label):
        simulate_executor_loss(spark)
        return stored(df, label)

    monkeypatch.setattr(corpus_pipeline, "stored", store_after_executor_loss)
    corpus_dir = write_corpus(
        tmp_path, documents=clean_rows + rejected_rows, benchmark=[(1, item)]
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    # Source a is capped at 2x upsampling, so the remaining budget samples b at exactly 1x.
    assert Counter(row[:4] for row in result) == {
        row: 2 - row[0] % 2 for row in clean_rows
    }
    assert len({(row.shard, row.slot) for row in result}) == len(result)
