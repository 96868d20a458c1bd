"""NumPy implementation of the maximum-entropy language model: batch features, scoring and gradient updates.

An outcome is predicted in two softmax steps: its class, then its index within the class (Goodman, 2001).
Each step adds one weight row per context feature to the unigram log-probabilities. Rows are selected by
feature hashing (Mikolov et al., 2011), so the model size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import lengths_to_offsets, mix64

# Token lags for each feature: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))
STEPS = 2
TOKENS_PER_BATCH = 2048
# This bound prevents overflow in `exp` and keeps weight deltas within 16 bits in units of `WEIGHT_UNIT`.
MAX_WEIGHT = 7.5
WEIGHT_UNIT = 2.0**-11
START_TOKEN_ID = -1


@dataclass(frozen=True)
class Tokens:
    """Concatenated texts with `counts` tokens each. `ids` provide the context and `outcomes` are the targets."""

    ids: np.ndarray
    outcomes: np.ndarray
    counts: np.ndarray


class MaxentModel:
    """`weights` has shape (steps, features, rows, width); `unigram` has width * width outcomes."""

    def __init__(self, unigram: np.ndarray, weights: np.ndarray):
        self._rows_per_table, self._width = weights.shape[2:]
        self.table = weights.reshape(-1, self._width)
        outcome_probs = np.maximum(unigram, 1e-20).reshape(self._width, self._width)
        class_probs = outcome_probs.sum(axis=1, keepdims=True)
        # One row of conditional priors per class, followed by a row of class priors.
        self._priors = np.vstack(
            [outcome_probs / class_probs, class_probs.T / class_probs.sum()]
        ).astype(np.float32)
        # Preallocated buffers for `_add_steps`.
        self._first_places = np.empty(len(self.table), np.int32)
        self._pair_cells = np.arange(
            len(FEATURES) * TOKENS_PER_BATCH * self._width // 2
        ).reshape(-1, self._width // 2)

    def log10_gains(self, tokens: Tokens) -> np.ndarray:
        """Return log10(P(outcome | context) / P_unigram(outcome)) for each token."""
        gains = np.zeros(len(tokens.ids))
        for batch, rows, priors, targets in self._decisions(tokens):
            factors = _exp_of_sum(self._weights(rows[0]), map(self._weights, rows[1:]))
            gains[batch] += np.log10(
                factors.take(targets) / np.einsum("tw,tw->t", factors, priors)
            )
        return gains

    def learn(self, tokens: Tokens, uses: np.ndarray, learning_rate: float) -> None:
        """Apply mini-batch gradient updates in place.

        `uses` holds per-row update counts and is incremented in place. A row's step size decays with its count.
        """
        for _, rows, priors, targets in self._decisions(tokens):
            weights = self._weights(rows)
            errors = _exp_of_sum(weights[0].copy(), weights[1:])
            errors *= priors
            errors /= -np.einsum("tw->t", errors)[:, None]
            errors.ravel()[targets] += 1
            rows = rows.ravel()
            previous_uses = uses.take(rows)
            np.add.at(uses, rows, 1)
            # A batch's updates are applied together, so cap the step size of rows shared by many tokens.
            step_sizes = np.minimum(
                learning_rate / np.sqrt(previous_uses + 1),
                1 / (uses.take(rows) - previous_uses),
            )
            steps = errors * step_sizes.astype(np.float32).reshape(len(FEATURES), -1, 1)
            self._add_steps(
                rows, weights.reshape(len(rows), -1), steps.reshape(len(rows), -1)
            )
        np.clip(self.table, -MAX_WEIGHT, MAX_WEIGHT, out=self.table)

    def _weights(self, rows: np.ndarray) -> np.ndarray:
        # Row indices are always in range, and clipping is cheaper than bounds checking.
        return self.table.take(rows, axis=0, mode="clip")

    def _add_steps(
        self, rows: np.ndarray, weights: np.ndarray, steps: np.ndarray
    ) -> None:
        """Scatter-add `steps` to the table's `rows` in order. `weights` is a copy of those rows and is overwritten.

        `np.add.at` processes one element at a time, so it is only used for a row's updates after the first.
        """
        positions = np.arange(len(rows), dtype=np.int32)
        # Write in reverse so each row's first position overwrites its later ones.
        self._first_places.put(rows[::-1], positions[::-1])
        first_positions = self._first_places.take(rows)
        duplicates = np.flatnonzero(first_positions != positions)
        first_positions = first_positions.take(duplicates)
        weights += steps
        # View as complex64 to update two float32 weights per element.
        pair_indices = self._pair_cells.take(first_positions, axis=0)
        duplicate_steps = steps.take(duplicates, axis=0)
        np.add.at(
            weights.view(np.complex64).ravel(),
            pair_indices.ravel(),
            duplicate_steps.view(np.complex64).ravel(),
        )
        updated = _as_row_view(weights)
        updated.put(duplicates, updated.take(first_positions))
        _as_row_view(self.table).put(rows, updated)

    def _decisions(
        self, tokens: Tokens
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (batch slice, row indices per feature, priors, flat target indices) per softmax step and batch.

        The steps share no weights, so running them one after the other halves the CPU cache working set.
        """
        contexts = _context_hashes(tokens)
        table_offsets = (
            np.arange(STEPS * len(FEATURES)).reshape(STEPS, -1, 1)
            * self._rows_per_table
        )
        token_offsets = np.arange(TOKENS_PER_BATCH) * self._width
        classes, members = np.divmod(tokens.outcomes, self._width)
        for offsets, prior_rows, targets in zip(
            table_offsets,
            (np.full_like(classes, self._width), classes),
            (classes, members),
        ):
            for start in range(0, len(tokens.ids), TOKENS_PER_BATCH):
                batch = slice(start, start + TOKENS_PER_BATCH)
                hashes = mix64(contexts[:, batch] + prior_rows[batch]) >> np.uint64(32)
                rows = offsets + (hashes.view(np.int64) * self._rows_per_table >> 32)
                priors = self._priors.take(prior_rows[batch], axis=0)
                yield batch, rows, priors, token_offsets[: len(priors)] + targets[batch]


def _exp_of_sum(total: np.ndarray, terms: Iterable[np.ndarray]) -> np.ndarray:
    """Add `terms` to `total` and exponentiate the result, all in place."""
    for term in terms:
        total += term
    return np.exp(total, out=total)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per row, so each row is copied in a single operation."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()


def _context_hashes(tokens: Tokens) -> np.ndarray:
    """Return context hashes of shape (features, tokens). Contexts never cross text boundaries."""
    positions = np.arange(len(tokens.ids)) - np.repeat(
        lengths_to_offsets(tokens.counts)[:-1], tokens.counts
    )
    lags = {lag for feature in FEATURES for lag in feature}
    lagged_ids = {
        lag: np.where(positions < lag, START_TOKEN_ID, np.roll(tokens.ids, lag))
        for lag in lags
    }
    hashes = np.zeros((len(FEATURES), len(tokens.ids)), np.int64)
    for feature_hashes, feature in zip(hashes, FEATURES):
        for lag in feature:
            feature_hashes += lagged_ids[lag]
            feature_hashes *= 0x2545F4914F6CDD1D
    return hashes
