"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.runtime.frames import create_local_df
from tests.support import get_sample_data_dir

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "hash",
        "bytes",
        "digest",
        "words",
        "word",
        "count",
        "length",
        "start",
        "ids",
        "score",
        "kept",
    ),
    *(
        "position",
        "slot",
        "depth",
        "prefix",
        "block",
        "bands",
        "vector",
        "space",
        "docs",
        "class_id",
        "shard_id",
    ),
    "with.dot",
)


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ru te sa no vi pe du"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " two  words ",
    "12345 67.89 !?",
    "no\xa0break \u2003 wide\u2009 \u3000 space \x85 \x1c \x00 it's they'll",
    "émoji 🙂🙂 漢字かな Привет e\u0301 İß",
    "same line\nsame line\n\n\n \n \nsame line\r\nsame line",
    "before  <|endoftext|>  after",
    "x" * 5000,
    generate_text(40_000, seed=99),
]

# The edge-case texts, followed by a duplicate row, a duplicate ID and two null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another text"),
    (None, "one"),
    (None, None),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra null columns to test for column name collisions."""
    extra_columns = [
        lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS
    ]
    return create_local_df(spark, rows, "doc_id long, text string").select(
        "*", *extra_columns
    )


def apply_to_texts(
    spark: SparkSession, texts: Sequence[str | None], expression: Column
) -> list:
    """Evaluate an expression on the `text` column and return the results in input order."""
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def load_sample_rows(scale: str = "sf0.001") -> list[tuple[int, str]]:
    table = pq.read_table(f"{get_sample_data_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
