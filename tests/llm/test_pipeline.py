from __future__ import annotations

import numpy as np

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples, values

BENCHMARK_ITEM = generate_text(100, 30)
PASSAGE = "\n".join(generate_text(200 + i, 20) for i in range(3))
PLANTED_DOCUMENTS = {
    20: f"{generate_text(20, 80)}\n{PASSAGE}",
    21: f"{PASSAGE}\n{generate_text(21, 80)}",
    22: generate_text(20, 80),
    23: generate_text(23, 3000),
    24: f"{generate_text(23, 3000)} extra",
    25: f"{generate_text(25, 80)} {BENCHMARK_ITEM}",
    26: "again and " * 100,
}


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "'s' AS source", "bigint(length(text)) AS n_chars"
    )
    with_conflicting_columns(
        docs_df, "kept", "fingerprint", "spans", "ids"
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, tmp_path, scratch
):
    data_dir = write_tables(
        spark, tmp_path, [*EDGE_CASE_ROWS, *PLANTED_DOCUMENTS.items()]
    )
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.keep(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert set(values(docs_df, "n_chars = length(text)")) == {True}
        doc_ids_by_stage[name] = values(docs_df, "doc_id")

    assert doc_ids_by_stage == {
        "quality_rules": [None, -9, 6, 8, 8, 8, 20, 21, 22, 23, 24, 25],
        "line_dedup": [None, -9, 6, 8, 8, 8, 20, 21, 23, 24, 25],
        "simhash_near_dedup": [None, -9, 6, 8, 20, 21, 23, 25],
        "benchmark_decontamination": [None, -9, 6, 8, 20, 21, 23],
    }


def test_pipeline_packs_cleaned_texts_end_to_end(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, list(PLANTED_DOCUMENTS.items()))
    packed_rows = collect_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    )
    expected = [
        token_id
        for text in (
            PLANTED_DOCUMENTS[20],
            generate_text(21, 80),
            PLANTED_DOCUMENTS[23],
        )
        for token_id in (*reference_token_ids(text), 1)
    ]
    assert (
        np.frombuffer(b"".join(ids for _, _, ids in packed_rows), "<u4").tolist()
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])))
        == []
    )


def test_line_dedup_drops_documents_trimmed_below_twenty_words(spark, tmp_path):
    rows = [
        (1, PASSAGE),
        (2, f"{PASSAGE}\n{generate_text(2, 19)}"),
        (3, f"{PASSAGE}\n{generate_text(3, 20)}"),
        (4, "uncut"),
    ]
    assert values(
        corpus_pipeline.line_dedup(
            spark, make_documents_df(spark, rows), str(tmp_path)
        ),
        "doc_id",
    ) == [1, 3, 4]
