"""Score texts with a hashed maximum-entropy language model trained on the whole corpus.

    P(word | context) = P(class | context) * P(outcome | class, context) * P(word | outcome)

The most frequent words each have a dedicated outcome. Other words share outcomes in proportion to their
exact, smoothed corpus counts, so probabilities sum to one over the vocabulary plus an unknown word, and
zero weights give the unigram model. A bounded number of frequent word counts is broadcast; the rest are
looked up with a join. Training uses iterative parameter mixing (McDonald et al., 2010): in each pass,
tasks run gradient descent from the same weights, and their updates are averaged per weight row.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from martwright.errors import MartwrightError
from martwright.llm.arrays import (
    aligned_copy,
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    segment_sums,
)
from martwright.llm.maxent import FEATURES, STEPS, WEIGHT_UNIT, MaxentModel, Tokens
from martwright.llm.words import EncodedTexts, list_words, split_words
from martwright.llm.workers import Columns, rebatch_by_bytes, map_batches, text_or_empty
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize

SMOOTHING = 0.1
# Words never contain spaces, so the end-of-text token cannot collide with a real word.
END_TOKEN = " "
MAX_FREQUENT_WORD_LENGTH = 64
COUNT_BATCH_BYTES = 16 << 20
LOOKUP_BYTES = 16 << 20
ROWS_PER_BLOCK = 64


@dataclass(frozen=True)
class ModelSettings:
    """The model has `width` classes of `width` outcomes, and `feature_rows` rows per feature and softmax.

    The corpus is split into `passes` shards by text hash, so each text is used for training exactly once.
    """

    width: int = 32
    feature_rows: int = 1 << 15
    frequent_words: int = 1 << 18
    passes: int = 2
    tokens_per_task: int = 4_000_000
    learning_rate: float = 0.1

    def __post_init__(self):
        if self.width < 2 or self.width % 2 or self.feature_rows % ROWS_PER_BLOCK:
            raise MartwrightError(
                f"width must be even, and feature_rows a multiple of {ROWS_PER_BLOCK}"
            )


@dataclass(frozen=True)
class Lexicon:
    """Frequent `words` sorted by descending `counts`, from a corpus of `tokens` tokens and `distinct` words."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int
    outcome_count: int

    @property
    def mass(self) -> float:
        """Total smoothed count of all words, including the unknown word."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def outcomes(self, ranks: np.ndarray) -> np.ndarray:
        """Map word ranks to outcomes. About three quarters hold one word each; the last holds all rare words."""
        n_dedicated = self.outcome_count * 3 // 4 - 1
        last = self.outcome_count - 1
        return np.select(
            [ranks == len(self.words), ranks < n_dedicated],
            [last, ranks],
            n_dedicated + ranks % (last - n_dedicated),
        )

    def unigram(self) -> np.ndarray:
        masses = np.append(
            self.counts + SMOOTHING, self.mass - (self.counts + SMOOTHING).sum()
        )
        return (
            np.bincount(
                self.outcomes(np.arange(len(masses))), masses, self.outcome_count
            )
            / self.mass
        )

    def read(self, encoded_batches: list[EncodedTexts]) -> Iterator[Tokens]:
        """Yield each batch's tokens. A token's ID is its frequency rank, or `len(self.words)` for a rare word.

        Each lookup rehashes all frequent words, so `encoded_batches` share a single lookup.
        """
        vocabularies = pa.chunked_array([words.vocabulary for words in encoded_batches])
        ranks = pc.index_in(vocabularies, self.words.cast(vocabularies.type))
        outcomes = self.outcomes(np.arange(len(self.words) + 1)).astype(np.int32)
        for words, offset in zip(
            encoded_batches,
            lengths_to_offsets([len(words.vocabulary) for words in encoded_batches]),
        ):
            ids = (
                ranks.slice(offset, len(words.vocabulary))
                .fill_null(len(self.words))
                .to_numpy()
                .take(words.codes)
            )
            yield Tokens(ids, outcomes.take(ids), words.counts)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `word_counts` holds every `word` and its `count`; the other fields are bounded in size."""

    word_counts: DataFrame
    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings(), text: str = "text"
) -> LanguageModel:
    """Train a model on all rows, including duplicates. With empty input, every token has probability one.

    Tokens are the ASCII-lowercased words followed by an end token; a null text yields only the end token.
    Word counts are exact, but the weights also depend on how the input is partitioned.
    """
    texts = docs.select(text_or_empty(text).alias("text"))
    partial_counts = map_batches(texts, _count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(word_counts, settings)
    weights = np.zeros(
        (STEPS, len(FEATURES), settings.feature_rows, settings.width), np.float32
    )
    n_tasks = max(
        1, math.ceil(lexicon.tokens / settings.passes / settings.tokens_per_task)
    )
    for pass_index in range(settings.passes):
        shard = texts.filter(
            pmod(xxhash64("text"), settings.passes) == pass_index
        ).coalesce(n_tasks)
        weights = _train_pass(
            shard, lexicon, weights, settings.learning_rate / math.sqrt(pass_index + 1)
        )
    return LanguageModel(word_counts, lexicon, weights)


def score_texts(
    docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity` per row.

    `score` is the model's log10 probability of the whole text, and `base_score` is the unigram equivalent.
    Rows with null or duplicate IDs are scored independently. Other columns are ignored.
    """
    lexicon = model.lexicon
    model_bc = docs.sparkSession.sparkContext.broadcast((lexicon, model.weights))
    texts = docs.select(col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    schema = "doc_id long, n_tokens long, n_frequent long, frequent_score double, gain double, rare array<string>"
    scored = map_batches(
        texts, lambda batches: _score_batches(batches, *model_bc.value), schema
    )
    # Materialize the row IDs so they stay stable if a downstream task is retried.
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))

    rare_totals = _aggregate_rare_words(
        scored.select("row", explode("rare").alias("word")), model.word_counts
    )
    log_counts = col("frequent_score") + coalesce(
        col("rare_score").cast("double"), lit(0.0)
    )
    base_score = log_counts - col("n_tokens") * math.log10(lexicon.mass)
    score = base_score + col("gain")
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _aggregate_rare_words(words: DataFrame, word_counts: DataFrame) -> DataFrame:
    """For each `row`, count the known words and sum the log10 smoothed counts of all its words.

    Decimal sums are order-independent but slow. Instead, each distinct word's value is converted once to a
    fixed-point integer, whose high and low digits are summed separately to avoid overflow.
    """

    def scaled_log(count: Column) -> Column:
        return (log10(count + SMOOTHING).cast("decimal(18, 15)") * 10**15).cast("long")

    joined = lookup(
        words,
        word_counts.select("word", scaled_log(col("count")).alias("digits")),
        "word",
    )
    log_count = coalesce("digits", scaled_log(lit(0)))
    high = F.sum(call_function("div", log_count, lit(10**8)))
    low = F.sum(log_count % 10**8)
    total = high * Decimal("1e-7") + low * Decimal("1e-15")
    return joined.groupBy("row").agg(
        F.count("digits").alias("n_rare"), total.alias("rare_score")
    )


def _tokenize(
    texts: pa.Array, tokenizer: Callable[[pa.Array], EncodedTexts]
) -> EncodedTexts:
    words = tokenizer(pc.ascii_lower(texts))
    return EncodedTexts(
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
        np.insert(words.codes, words.bounds[1:], len(words.vocabulary)),
        lengths_to_offsets(words.counts + 1),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, COUNT_BATCH_BYTES):
        words = _tokenize(batch["text"], split_words)
        yield {"word": words.vocabulary, "count": np.bincount(words.codes)}


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[tuple[pa.RecordBatch, EncodedTexts, Tokens]]:
    """Yield each size-limited batch with its encoded words and tokens."""
    for group in _group_lookup_batches(rebatch_by_bytes(batches)):
        encoded_batches = [_tokenize(batch["text"], list_words) for batch in group]
        yield from zip(group, encoded_batches, lexicon.read(encoded_batches))
        # Free the encoded words before tokenizing the next group.
        del encoded_batches


def _group_lookup_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches up to `LOOKUP_BYTES` in total. An oversized batch forms its own group."""
    group, group_bytes = [], 0
    for batch in batches:
        if group and group_bytes + batch.nbytes > LOOKUP_BYTES:
            yield group
            group, group_bytes = [], 0
        group.append(batch)
        group_bytes += batch.nbytes
    if group:
        yield group


def _build_lexicon(word_counts: DataFrame, settings: ModelSettings) -> Lexicon:
    """Build the lexicon from the top frequency bands that fit entirely within `frequent_words`.

    There are fewer than 512 bands, so their statistics are safe to collect to the driver.
    """
    band = when(
        octet_length("word") <= MAX_FREQUENT_WORD_LENGTH, floor(8 * log2("count"))
    )
    bands = word_counts.groupBy(band.alias("band")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    bands = bands.collect()
    min_band = math.inf
    capacity = settings.frequent_words
    for row in sorted((row for row in bands if row.band is not None), reverse=True):
        if row.words > capacity:
            break
        min_band = row.band
        capacity = capacity - row.words
    frequent = (
        word_counts.filter(band >= min_band)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    totals = sum(row.tokens for row in bands), sum(row.words for row in bands)
    return Lexicon(
        frequent["word"].combine_chunks(),
        frequent["count"].to_numpy(),
        *totals,
        settings.width**2,
    )


def _train_pass(
    texts: DataFrame, lexicon: Lexicon, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Run one training pass and return the updated weights.

    Per-task updates are shuffled in blocks of weight rows, so no single node receives all of them.
    """
    model_bc = texts.sparkSession.sparkContext.broadcast((lexicon, weights))
    schema = "block int, change binary, uses binary"
    deltas = map_batches(
        texts,
        lambda batches: _compute_weight_updates(
            batches, *model_bc.value, learning_rate
        ),
        schema,
    )
    averaged = map_batches(
        deltas.repartition("block"), _average_weight_updates, "block int, change binary"
    ).toArrow()
    model_bc.destroy()
    updated = weights.copy().reshape(-1, ROWS_PER_BLOCK * weights.shape[-1])
    for batch in averaged.to_batches():
        data, _ = flat_bytes(batch["change"])
        updated[batch["block"].to_numpy()] += data.view(np.float32).reshape(
            -1, updated.shape[1]
        )
    return updated.reshape(weights.shape)


def _compute_weight_updates(
    batches: Iterator[pa.RecordBatch],
    lexicon: Lexicon,
    start: np.ndarray,
    learning_rate: float,
) -> Iterator[Columns]:
    model = MaxentModel(lexicon.unigram(), aligned_copy(start))
    update_counts = np.zeros(len(model.table), np.int64)
    for _, _, tokens in _tokenize_batches(batches, lexicon):
        model.learn(tokens, update_counts, learning_rate)
    update_counts = update_counts.reshape(-1, ROWS_PER_BLOCK)
    # Quantise the deltas to integers to reduce shuffle size and make their sum order-independent.
    deltas = model.table.reshape(len(update_counts), -1)
    deltas -= start.reshape(deltas.shape)
    deltas /= WEIGHT_UNIT
    deltas = np.rint(deltas, out=deltas).astype(np.int16)
    blocks = np.flatnonzero(update_counts.any(axis=1))
    bounds = np.arange(len(blocks) + 1)
    yield {
        "block": blocks,
        "change": binary_array(deltas[blocks].ravel(), bounds * deltas.shape[1]),
        "uses": binary_array(update_counts[blocks].ravel(), bounds * ROWS_PER_BLOCK),
    }


def _average_weight_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Average each weight row's deltas, weighted by how often each task updated the row."""
    weighted_sums = defaultdict(int)
    total_counts = defaultdict(int)
    for batch in batches:
        for block, delta_bytes, count_bytes in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            update_counts = np.frombuffer(count_bytes, np.int64)[:, None]
            weighted_sums[block] += update_counts * np.frombuffer(
                delta_bytes, np.int16
            ).reshape(ROWS_PER_BLOCK, -1)
            total_counts[block] += update_counts
    means = (
        WEIGHT_UNIT * weighted_sums[block] / np.maximum(total_counts[block], 1)
        for block in weighted_sums
    )
    yield {
        "block": list(weighted_sums),
        "change": [mean.astype(np.float32).tobytes() for mean in means],
    }


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, weights: np.ndarray
) -> Iterator[Columns]:
    """Yield each text's partial score and its rare words, whose counts are joined in later."""
    model = MaxentModel(lexicon.unigram(), aligned_copy(weights))
    log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)
    for batch, words, tokens in _tokenize_batches(batches, lexicon):
        is_rare = tokens.ids == len(lexicon.words)
        rare_counts = segment_sums(is_rare, words.bounds, np.int64)
        rare_words = words.vocabulary.take(words.codes[is_rare])
        yield {
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts,
            "n_frequent": words.counts - rare_counts,
            "frequent_score": segment_sums(log_counts[tokens.ids], words.bounds),
            "gain": segment_sums(model.log10_gains(tokens), words.bounds),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(rare_counts).astype(np.int32), rare_words
            ),
        }
