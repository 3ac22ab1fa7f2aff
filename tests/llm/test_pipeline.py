"""Test the pipeline end to end on a corpus that exercises every stage."""

import pytest

import corpus_pipeline
from shoptally.llm import queries, repeated_lines, tasks
from shoptally.llm.__main__ import main
from shoptally.llm.token_store import read_tokens
from shoptally.operators import joins
from shoptally.session import settings
from shoptally.storage import materialize
from tests.compare import assert_same_rows, create_df, collect_rows
from tests.llm.corpora import (
    apply_random_edits,
    generate_words,
    text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
BENCHMARK_ITEM = text("item", 30)


def write_tables(spark, data_dir, rows):
    docs_df = with_clashing_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return docs_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, text(i, 80, lang), lang, ("a", "b", None)[i % 3])
        for i, lang in enumerate(["en", "fr"] * 30)
    ]
    no_language_rows = [(100, None, "en", "a"), (101, "12345", None, None)]
    duplicate_rows = [
        (102, " ".join(apply_random_edits(generate_words(0, 80), 0, 1)), "en", "b"),
        (103, clean_rows[1][1], "fr", "a"),
        clean_rows[2],
    ]
    contaminated_rows = [(104, f"{text(104, 50)} {BENCHMARK_ITEM}", "en", "a")]
    docs_df = write_tables(
        spark,
        tmp_path,
        clean_rows + no_language_rows + duplicate_rows + contaminated_rows,
    )

    ids_by_stage, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )
    expected_by_stage = (
        clean_rows + duplicate_rows + contaminated_rows,
        clean_rows + contaminated_rows,
        clean_rows,
    )
    assert ids_by_stage[:3] == [
        sorted(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert [
        sum(doc_id % 3 == source for doc_id in ids_by_stage[3]) for source in range(3)
    ] == [10, 20, 30]

    output_rows = sorted(
        collect_rows(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens"))
        )
    )
    assert [row[0] for row in output_rows] == ids_by_stage[3]
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == len(output_rows)
    assert [row[1] for row in output_rows] == [
        0,
        *(start + length for _, start, length, _ in output_rows[:-1]),
    ]


def test_cli_runs_query(spark, tmp_path):
    write_tables(spark, tmp_path, [(7, BENCHMARK_ITEM, "en", "a")])
    main(
        [
            "benchmark_leaks",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).first()[:2] == (7, True)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.secret_spans, queries.repeated_line_removal]
)
def test_result_is_unchanged_without_broadcast_joins(
    spark, archives, monkeypatch, query
):
    expected = collect_rows(query(spark, archives["small"]))
    for module in (joins, tasks, repeated_lines):
        monkeypatch.setattr(module, "MOST_BROADCAST_ROWS", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, archives["small"]), expected)
