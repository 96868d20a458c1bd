"""End-to-end tests for the five-stage corpus pipeline on synthetic documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.queries import PACKING_TOKENIZER, tokenizer_file
from martwright.runtime.frames import create_local_df
from martwright.runtime.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_tuples

TEXTS = {
    1: generate_text(200, 1),
    2: generate_text(200, 1) + " kalo",
    3: f"{generate_text(100, 3)} ana@mail.example {generate_text(100, 4)}",
    4: generate_text(30_000, 5),
    5: f"{generate_text(10, 6)}\n" * 20,
    6: generate_text(10, 7),
    7: " ".join(map(str, range(100))),
    8: "",
    9: None,
    None: generate_text(80, 8),
}


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    full_rows = [
        (doc_id, text, None if doc_id == 3 else "aa", None, None, "clash")
        for doc_id, text in rows
    ]
    return create_local_df(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long, row string",
    )


def test_each_stage_produces_expected_output(spark):
    docs_df, doc_ids_by_stage = table(spark, [*TEXTS.items(), (1, TEXTS[1])]), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 6],
        [None, 1, 1, 2, 3, 4],
        [None, 1, 3, 4],
        [None, 1, 3, 4],
    ]
    assert all(
        row.n_chars == len(row.text) and row.row == "clash" for row in docs_df.collect()
    )

    pieces = collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, docs_df, ""), "doc_id", "start", "ids"
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    for doc_id in doc_ids_by_stage[-1]:
        *ids, end_id = np.frombuffer(
            b"".join(ids for piece_doc_id, _, ids in pieces if piece_doc_id == doc_id),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(ids), end_id) == (
            TEXTS[doc_id].replace("ana@mail.example", "[EMAIL]"),
            1,
        )


def test_language_stage_drops_only_texts_without_letters_when_labels_are_missing(spark):
    docs_df = table(spark, list(TEXTS.items())).withColumn(
        "lang", lit(None).cast("string")
    )
    filtered_df = corpus_pipeline.identify_languages(spark, docs_df, "")
    assert [doc_id for (doc_id,) in collect_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_run_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
