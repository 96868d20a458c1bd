"""Language identification that models each text as a mixture of languages.

Each language is a distribution over hashed byte n-grams, estimated from all labelled texts. Each word is
assumed to come from one language, and expectation-maximisation (EM) estimates the mixture proportions.
A language is added to a text's mixture only if it improves the log-likelihood by more than a penalty
(based on Lui, Lau and Baldwin, 2014). A uniform distribution serves as the fallback language `und` for
words that match no trained language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.errors import MartwrightError
from martwright.llm.arrays import (
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
    segment_sums,
)
from martwright.llm.words import EncodedTexts, split_words
from martwright.llm.workers import (
    BATCH_BYTES,
    Columns,
    rebatch_by_bytes,
    map_batches,
    apply_text_udf,
    text_or_empty,
)

UNDETERMINED = "und"
PREDICTION_FIELDS = "lang_pred string, score double, languages array<struct<lang string, proportion double>>"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
SMOOTHING = 0.01
MAX_EM_STEPS = 200
EM_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageProfiles:
    """`log_probabilities[i]` is the n-gram distribution of `languages[i]`; an extra last row is uniform."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_profiles(
    docs: DataFrame, text: str = "text", label: str = "lang", max_languages: int = 256
) -> LanguageProfiles:
    """Train n-gram profiles on all rows whose label is neither null nor `und`, including duplicates.

    Counts are pre-aggregated per task, so a dominant language does not cause skew. The model holds
    `BUCKETS` values per language. More than `max_languages` distinct labels raise `MartwrightError`.
    """
    labelled = docs.select(
        text_or_empty(text).alias("text"), col(label).cast("string").alias("lang")
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise MartwrightError(f"{label} has more than {max_languages} values")

    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, bucket int, ngrams long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    counts = np.zeros((len(languages) + 1, BUCKETS))
    if totals.num_rows:
        lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    counts[-1] = 1
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageProfiles(
        tuple(languages),
        np.log((1 - SMOOTHING) * probs + SMOOTHING / BUCKETS, dtype=np.float32),
    )


def identify_language(
    text: Column | str, profiles: LanguageProfiles, penalty: float = 4.0
) -> Column:
    """Return a struct of the top trained language `lang_pred`, its `score`, and all `languages` with proportions.

    The score is the top language's proportion of the words that contain a letter. Each additional language
    must improve the log-likelihood by more than `penalty * log(1 + words)`. Ties are broken by language name.
    Null texts, texts without letters, and empty profiles all yield `und`, a score of 0 and no languages.
    """
    profiles_bc = SparkSession.active().sparkContext.broadcast(profiles)
    # Limit the batch size, since each batch stores one likelihood per word and language.
    max_bytes = min(BATCH_BYTES, 8 * BATCH_BYTES // len(profiles.log_probabilities))
    return apply_text_udf(
        lambda texts: _predict(texts, profiles_bc.value, penalty),
        PREDICTION_FIELDS,
        text,
        max_bytes,
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unchanged rows whose predicted language is in `languages` and scores at least `min_score`.

    `languages` defaults to all trained languages. If it is omitted and the profiles are empty, only texts
    without letters are dropped.
    """
    if languages is None and not profiles.languages:
        return docs.filter(text_or_empty(text).rlike(r"\p{L}"))
    allowed_languages = list(profiles.languages if languages is None else languages)
    prediction = identify_language(text, profiles)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _normalise_words(texts: pa.Array) -> EncodedTexts:
    """Lowercase each word, strip non-letters and pad both ends with a space. Drop words without letters."""
    words = split_words(texts)
    letters = pc.utf8_lower(words.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(letters))
    cleaned = pc.replace_substring_regex(
        letters.filter(has_non_alpha), r"^\PL+|[^\pL\pM]+", ""
    )
    letters = pc.replace_with_mask(letters, has_non_alpha, cleaned)
    has_letter = (pc.binary_length(letters).to_numpy() > 0)[words.codes]
    empty = pa.scalar("", letters.type)
    space = pa.scalar(" ", letters.type)
    padded = pc.binary_join_element_wise(empty, letters, empty, space)
    return EncodedTexts(
        padded,
        words.codes[has_letter],
        lengths_to_offsets(segment_sums(has_letter, words.bounds, np.int64)),
    )


def _ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each n from 2, yield the hash bucket of the n-gram ending at each byte.

    Positions where the n-gram would cross a word boundary get the sentinel `BUCKETS`.
    """
    ngrams = data.astype(np.uint32)
    positions = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for lag in range(1, MAX_NGRAM_LENGTH):
        ngrams[lag:] |= data[:-lag].astype(np.uint32) << np.uint32(8 * lag)
        yield np.where(
            positions < lag,
            BUCKETS,
            (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS),
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(BUCKETS + 1))
    for batch in rebatch_by_bytes(batches):
        for language in batch["lang"].unique():
            words = _normalise_words(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            data, bounds = flat_bytes(words.vocabulary)
            weights = np.repeat(
                np.bincount(words.codes, minlength=len(words.vocabulary)),
                np.diff(bounds),
            ).astype(float)
            for buckets in _ngram_buckets(data, bounds):
                totals[language.as_py()] += np.bincount(buckets, weights, BUCKETS + 1)
    for language, counts in totals.items():
        observed = np.flatnonzero(counts[:BUCKETS])
        yield {
            "lang": [language] * len(observed),
            "bucket": observed,
            "ngrams": counts[observed].astype(np.int64),
        }


def _word_likelihoods(vocabulary: pa.Array, profiles: LanguageProfiles) -> np.ndarray:
    """Return likelihoods of shape (languages, words), scaled so that each word's maximum is 1."""
    data, bounds = flat_bytes(vocabulary)
    ngrams = [buckets.astype(np.intp) for buckets in _ngram_buckets(data, bounds)]
    tables = np.pad(profiles.log_probabilities, ((0, 0), (0, 1)))
    # All n-gram orders cover the same bytes, so average their log-likelihoods to avoid double counting.
    scores = np.stack(
        [
            segment_sums(sum(table[buckets] for buckets in ngrams), bounds)
            for table in tables
        ]
    ) / len(ngrams)
    return np.exp(np.maximum(scores - scores.max(axis=0), -30))


def _predict(texts: pa.Array, profiles: LanguageProfiles, penalty: float) -> Columns:
    words = _normalise_words(texts)
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    scorable = np.flatnonzero(words.counts * len(profiles.languages))
    top_lang = np.full(len(texts), len(labels) - 1)
    scores = np.zeros(len(texts))
    proportions = np.zeros((len(texts), len(labels)))
    if len(scorable):
        likelihoods = _WordLikelihoods(
            _word_likelihoods(words.vocabulary, profiles).take(words.codes, 1),
            words.counts[scorable],
        )
        monolingual_ll = segment_sums(
            np.log(likelihoods.likelihoods),
            lengths_to_offsets(likelihoods.counts),
            np.float64,
        )
        selected = _select_languages(likelihoods, monolingual_ll, penalty)
        proportions[scorable] = selected.T
        top_lang[scorable] = np.where(
            selected[:-1].any(axis=0),
            selected[:-1].argmax(axis=0),
            monolingual_ll[:-1].argmax(axis=0),
        )
        scores[scorable] = proportions[scorable, top_lang[scorable]]
    rows, lang_indices = np.nonzero(proportions)
    order = np.lexsort((lang_indices, -proportions[rows, lang_indices], rows))
    entries = [
        pa.array(labels[lang_indices[order]], pa.string()),
        pa.array(proportions[rows, lang_indices][order]),
    ]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    mixtures = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["lang", "proportion"])
    )
    return {"lang_pred": labels[top_lang], "score": scores, "languages": mixtures}


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods of shape (languages, words) for concatenated non-empty texts with `counts` words each."""

    likelihoods: np.ndarray
    counts: np.ndarray

    def of(self, mask: np.ndarray) -> _WordLikelihoods:
        if mask.all():
            return self
        word_indices = concat_ranges(
            lengths_to_offsets(self.counts)[:-1][mask], self.counts[mask]
        )
        return _WordLikelihoods(
            self.likelihoods.take(word_indices, 1), self.counts[mask]
        )

    def joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            proportions.astype(np.float32), self.counts, axis=1
        )


def _select_languages(
    likelihoods: _WordLikelihoods, monolingual_ll: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's language proportions, using greedy forward selection on the log-likelihood.

    Start from the best single language and try the others by descending proportion in the full mixture.
    """
    min_gain = penalty * np.log1p(likelihoods.counts)
    proportions = np.eye(len(monolingual_ll))[:, monolingual_ll.argmax(axis=0)]
    current_ll = monolingual_ll.max(axis=0)
    full_mixture, full_ll = _fit_mixture(
        likelihoods, np.ones(monolingual_ll.shape, bool)
    )
    for candidates in np.argsort(-full_mixture, axis=0, kind="stable"):
        # The full mixture's log-likelihood is an upper bound for any subset, so most texts need no trial fit.
        needs_trial = (full_ll - current_ll > min_gain) & (
            proportions[candidates, np.arange(len(current_ll))] == 0
        )
        if needs_trial.any():
            text_indices = np.flatnonzero(needs_trial)
            allowed = proportions[:, text_indices] > 0
            allowed[candidates[text_indices], np.arange(len(text_indices))] = True
            trial, trial_ll = _fit_mixture(likelihoods.of(needs_trial), allowed)
            improved = trial_ll - current_ll[text_indices] > min_gain[text_indices]
            (
                proportions[:, text_indices[improved]],
                current_ll[text_indices[improved]],
            ) = (trial[:, improved], trial_ll[improved])
    return proportions


def _fit_mixture(
    likelihoods: _WordLikelihoods, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture of allowed languages with EM. Return the proportions and log-likelihoods."""
    proportions = allowed / allowed.sum(axis=0)
    active = likelihoods
    text_indices = np.arange(len(likelihoods.counts))
    for _ in range(MAX_EM_STEPS):
        joint = active.joint(proportions[:, text_indices])
        joint /= joint.sum(axis=0)
        expected_counts = segment_sums(joint, lengths_to_offsets(active.counts)).astype(
            float
        )
        # Clamp the counts to avoid floating-point underflow as a proportion approaches zero.
        expected_counts = np.maximum(expected_counts, 1e-9) * allowed[:, text_indices]
        updated = expected_counts / expected_counts.sum(axis=0)
        unconverged = (
            np.abs(updated - proportions[:, text_indices]).max(axis=0) > EM_TOLERANCE
        )
        proportions[:, text_indices] = updated
        if not unconverged.any():
            break
        active = active.of(unconverged)
        text_indices = text_indices[unconverged]
    return proportions, segment_sums(
        np.log(likelihoods.joint(proportions).sum(axis=0)),
        lengths_to_offsets(likelihoods.counts),
        float,
    )
