"""Turn raw documents into training sequences: language ID, quality filtering, deduplication, PII redaction, packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results are
checkpointed as Parquet on shared storage, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.language_id import filter_by_language, train_language_profiles
from martwright.llm.packing import assemble_sequences, pack_documents
from martwright.llm.pii.detect import redact
from martwright.llm.pii.labelling import label_corpus
from martwright.llm.pii.network import train_tagger
from martwright.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    read_documents,
    tokenizer_file,
)
from martwright.llm.repetition import drop_repetitive
from martwright.runtime.scratch import create_scratch_dir, scratch_scope
from martwright.runtime.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where no trained language covers half the text. Without `lang`, drop only letterless ones."""
    return filter_by_language(docs, train_language_profiles(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No documents are dropped."""
    redacted_df = docs.withColumn(
        "text", redact("text", train_tagger(label_corpus(docs)))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a 2048-token sequence."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, deleting each stage's scratch files once its output is written."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir, mode="append")
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as padded training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output_dir
    )


if __name__ == "__main__":
    main()
