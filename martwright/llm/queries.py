"""Run each corpus operator with default settings on a directory's full `documents` or `embeddings` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    to_json,
    transform,
)

from martwright.errors import MartwrightError
from martwright.llm import bpe
from martwright.llm.embedding_dedup import find_near_duplicate_vectors
from martwright.llm.expressions import let
from martwright.llm.jaccard_join import similarity_classes
from martwright.llm.language_id import identify_language, train_language_profiles
from martwright.llm.licenses import scan_licenses
from martwright.llm.lm_scoring import score_texts, train_language_model
from martwright.llm.packing import pack_documents
from martwright.llm.pii.detect import find_personal_data
from martwright.llm.pii.labelling import label_corpus
from martwright.llm.pii.network import train_tagger
from martwright.llm.pii.patterns import PATTERN_KINDS
from martwright.llm.repetition import repetition_profile
from martwright.llm.sharding import write_shards
from martwright.runtime.scratch import create_scratch_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MartwrightError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(tokenizer_dir, name)


def is_held_out(folds: int) -> Column:
    """Flag about one in `folds` documents as held out, using the CRC-32 of `doc_id` cast to a string.

    A null id yields null, which excludes the document from both the held-out and training sets.
    """
    return crc32(col("doc_id").cast("string")) % folds == 0


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the most restrictive category among them."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", inline(array(scan_licenses("text"))))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, plus all PII spans including the tagger's."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    docs = read_documents(spark, data_dir)
    detections = docs.select(
        "doc_id",
        find_personal_data("text", train_tagger(label_corpus(docs))).alias("found"),
    )
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])
    return detections.select(
        "doc_id",
        *(
            count_spans(pattern_spans, kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
        (size("found") - size(pattern_spans)).cast("long").alias("n_added"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed 2048-token training sequences."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        tokenizer_file(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", repetition_profile("text").alias("profile")).select(
        "doc_id", "profile.*"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component (same label, cosine similarity >= 0.98)."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 90% of the documents."""
    docs = read_documents(spark, data_dir)
    scores = score_texts(docs, train_language_model(docs.filter(~is_held_out(10))))
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.columns[1:]
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and class (Jaccard similarity >= 0.8 on five-word shingles)."""
    return similarity_classes(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    vocabulary = bpe.Vocabulary.read(tokenizer_file(MULTILINGUAL_RANKS))
    # JSON serialization gives comma-separated ids without first casting each id to a string.
    serialized_ids = let(
        to_json("ids").cast("binary"),
        lambda json: substring(json, lit(2), length(json) - 2),
    )
    return bpe.encode(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages using profiles trained on the labels of 80% of the documents."""
    docs = read_documents(spark, data_dir)
    prediction = identify_language(
        "text", train_language_profiles(docs.filter(~is_held_out(5)))
    )
    predicted = docs.select(
        "doc_id", is_held_out(5).alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def hashed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return each written document's shard and size."""
    written = write_shards(
        read_documents(spark, data_dir),
        f"{create_scratch_dir(spark, 'shards')}/documents",
    )
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return written.select(
        "doc_id", "shard_id", "shard_depth", text_bytes.alias("text_bytes")
    )
