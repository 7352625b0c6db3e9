from __future__ import annotations

import duckdb
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, sort_rows, generate_text
from waybill.llm import queries
from waybill.llm.line_dedup import IncrementalLineIndex, Run, remove_common_lines
from waybill.session import materialize


def kept(cleaned):
    return dict(cleaned.select("doc_id", "lines.kept").collect())


def test_removes_all_lines_whose_key_reaches_min_documents(scattered_spark):
    long_text = "\n".join(generate_text(n, 8) for n in range(20_000))
    rows = [
        (1, "Menu\nfirst\n\n menu\t\nÉté"),
        (2, "MENU\r\nsecond\n\nété\ntwice\ntwice"),
        (3, "menu"),
        (4, "Été\n\ntwice\n menu"),
        (None, f"menu\n{long_text}"),
        *[(5, "same row")] * 3,
    ]
    documents = make_corpus_df(
        scattered_spark, rows + EDGE_CASE_ROWS, ["hash", "lines", "doc"]
    )
    cleaned = remove_common_lines(documents, min_documents=3).select(
        "doc_id", "lines.*"
    )
    assert sort_rows(cleaned.collect()) == sort_rows(
        [
            (1, 5, 2, "first\n\nÉté"),
            (2, 6, 1, "second\n\nété\ntwice\ntwice"),
            (3, 1, 1, ""),
            (4, 4, 0, "Été\n\ntwice\n menu"),
            (None, 20_001, 1, long_text),
            *[(5, 1, 0, "same row")] * 3,
            *[
                (doc_id, (text or "").count("\n") + 1, 0, text or "")
                for doc_id, text in EDGE_CASE_ROWS
            ],
        ]
    )


def test_sample_corpus_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.COMMON_LINES_SQL).fetchall()
    assert sort_rows(queries.common_lines(spark, medium_data).collect()) == sort_rows(
        expected
    )


def test_min_chars_is_measured_in_code_points(spark):
    documents = make_corpus_df(spark, [(1, "éé\nabc"), (2, "éé\nabc")])
    cleaned = remove_common_lines(documents, min_documents=2, min_chars=3, batches=1)
    assert kept(cleaned) == {1: "éé", 2: "éé"}


def test_counts_persist_across_sessions_compactions_and_replayed_batches(
    spark, tmp_path
):
    def ingest(batch_id):
        with IncrementalLineIndex(
            spark, str(tmp_path), min_documents=3, fan_in=2
        ) as index:
            documents = make_corpus_df(spark, [(batch_id, f"footer\nbody {batch_id}")])
            return kept(index.ingest(documents, batch_id))[batch_id], index.runs()

    assert ingest(0) == ("footer\nbody 0", [Run(0, 0, 0)])
    assert ingest(1) == ingest(1) == ("footer\nbody 1", [Run(1, 0, 1)])
    assert ingest(2) == ("body 2", [Run(1, 0, 1), Run(0, 2, 2)])
    assert ingest(3) == ("body 3", [Run(2, 0, 3)])
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="counted for"):
        IncrementalLineIndex(spark, str(tmp_path), min_documents=4)


def test_batch_join_does_not_shuffle_index_runs(spark, tmp_path):
    lines = materialize(spark.sql("SELECT X'01' AS hash, 1L AS doc, 1 AS variant"))

    def get_plan(index):
        return (
            index.without_common(lines)._jdf.queryExecution().executedPlan().toString()
        )

    with IncrementalLineIndex(spark, str(tmp_path)) as index:
        index.add_lines(lines, 0)
        index.add_lines(lines, 1)
        assert get_plan(index).count("SortMergeJoin") == 2
        assert get_plan(index).count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_common_lines(make_corpus_df(spark, [])).collect() == []
