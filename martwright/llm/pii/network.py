"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

The model is small enough to process every character of a corpus on CPUs. Arrays are time-major with the
batch of windows last, so that one timestep for a thousand windows fits in the CPU cache.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from martwright.llm.pii.patterns import KINDS, Span

# Each ASCII character has its own symbol. All other characters map to a character class.
UPPER, LETTER, DIGIT, SPACE, OTHER, PADDING = range(128, 134)
# BIO tagging: tag 0 is outside any span, followed by one begin tag per kind, then one inside tag per kind.
TAGS = np.arange(1 + 2 * len(KINDS))
BEGIN = slice(1, 1 + len(KINDS))
INSIDE = slice(1 + len(KINDS), len(TAGS))
FORBIDDEN_TRANSITIONS = np.full((len(TAGS), len(TAGS)), -1e4, np.float32)
FORBIDDEN_TRANSITIONS[:, 0] = FORBIDDEN_TRANSITIONS[0, BEGIN] = FORBIDDEN_TRANSITIONS[
    TAGS[BEGIN], TAGS[INSIDE]
] = FORBIDDEN_TRANSITIONS[TAGS[INSIDE], TAGS[INSIDE]] = 0

TRAINING_WINDOW = 64
TRAINING_BATCH = 64
DIRECTIONS = (slice(None), slice(None, None, -1))


class LabelledText(NamedTuple):
    text: str
    spans: Sequence[Span]


class Tagger(NamedTuple):
    """Model weights or their gradients. `gates` and `outputs` hold one matrix per LSTM direction."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    transitions: np.ndarray


def encode_symbols(text: str) -> np.ndarray:
    return _symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
    )


def train_tagger(
    examples: Sequence[LabelledText],
    steps: int = 600,
    embedding_dim: int = 8,
    hidden_dim: int = 12,
    seed: int = 0,
) -> Tagger:
    """Maximise the CRF likelihood of random windows of the examples with Adam. Deterministic for a given seed."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(embedding_dim, hidden_dim, rng)
    symbols, tags = _concat_examples(examples)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    cell_states = np.zeros((2, hidden_dim, TRAINING_BATCH), np.float32)
    for step in range(1, steps + 1):
        indices = (
            rng.integers(len(symbols), size=TRAINING_BATCH)
            + np.arange(TRAINING_WINDOW)[:, None]
        )
        # Carry most cell states over from the previous batch so the network stays stable on much longer windows.
        cell_states *= rng.random(TRAINING_BATCH) < 0.8
        batch = symbols.take(indices, mode="wrap"), tags.take(indices, mode="wrap")
        _, gradients = loss_and_gradients(tagger, *batch, cell_states)
        clip_scale = min(
            1.0, 5 / (1e-9 + np.sqrt(sum(float((grad**2).sum()) for grad in gradients)))
        )
        learning_rate = 0.03 * min(1.0, 2 * (1 - (step - 1) / steps))
        for weights, gradient, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return tagger


def init_tagger(
    embedding_dim: int, hidden_dim: int, rng: np.random.Generator
) -> Tagger:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    gates = sample_normal(
        0.5 * (embedding_dim + hidden_dim) ** -0.5,
        2,
        4 * hidden_dim,
        embedding_dim + hidden_dim + 1,
    )
    gates[:, hidden_dim : 2 * hidden_dim, -1] = 0.5
    biases = np.where(TAGS[:, None] == 0, 3, 0).astype(np.float32)
    transitions = np.zeros_like(FORBIDDEN_TRANSITIONS)
    return Tagger(
        sample_normal(0.5, embedding_dim, PADDING + 1),
        gates,
        sample_normal(0.1, 2, len(TAGS), hidden_dim),
        biases,
        transitions,
    )


def tag_scores(
    tagger: Tagger,
    symbols: np.ndarray,
    cell_states: np.ndarray | None = None,
    tapes: Sequence[list | None] = (None, None),
) -> np.ndarray:
    """Return emission scores of shape (time, tags, windows) for symbols of shape (time, windows)."""
    if cell_states is None:
        cell_states = np.zeros(
            (2, tagger.outputs.shape[2], symbols.shape[1]), tagger.gates.dtype
        )
    scores = np.empty((len(symbols), len(TAGS), symbols.shape[1]), tagger.gates.dtype)
    forward, backward = (
        _forward_hidden_states(
            tagger.embeddings,
            tagger.gates[direction],
            symbols[order],
            cell_states[direction],
            tapes[direction],
        )
        for direction, order in enumerate(DIRECTIONS)
    )
    for step_scores, hidden_state in zip(scores, forward, strict=True):
        np.add(tagger.outputs[0] @ hidden_state, tagger.biases, out=step_scores)
    for step_scores, hidden_state in zip(scores[::-1], backward, strict=True):
        step_scores += tagger.outputs[1] @ hidden_state
    return scores


def decode(
    tagger: Tagger, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Viterbi decoding in place, overwriting `scores`.

    Return the indices of windows whose best path contains a span, their tags, and the per-step log-odds
    relative to the path with no spans.
    """
    transitions = tagger.transitions + FORBIDDEN_TRANSITIONS - tagger.transitions[0, 0]
    to_outside = transitions[:, 0, None]
    outside_to_begin = transitions[0, BEGIN, None]
    begin_to_inside, inside_to_inside = (
        np.diagonal(transitions[source, INSIDE])[:, None] for source in (BEGIN, INSIDE)
    )
    path_scores = scores
    path_scores[0] -= path_scores[0, 0].copy()
    for previous, current in pairwise(path_scores):
        current[1:] -= current[0]
        current[0] = (previous + to_outside).max(axis=0)
        current[BEGIN] += previous[0] + outside_to_begin
        current[INSIDE] += np.maximum(
            previous[BEGIN] + begin_to_inside, previous[INSIDE] + inside_to_inside
        )

    window_indices = np.flatnonzero(path_scores[-1].max(axis=0) > 0)
    path_scores = path_scores.transpose(0, 2, 1)[:, window_indices]
    tags = np.empty((len(path_scores), len(window_indices)), np.intp)
    tags[-1] = path_scores[-1].argmax(axis=1)
    for t in reversed(range(len(path_scores) - 1)):
        tags[t] = (path_scores[t] + transitions.T[tags[t + 1]]).argmax(axis=1)
    cumulative_scores = np.take_along_axis(path_scores, tags[:, :, None], axis=2)[
        :, :, 0
    ]
    return window_indices, tags.T, np.diff(cumulative_scores.T, prepend=0)


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray, cell_states: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean negative log-likelihood per window and its gradients.

    `cell_states` is updated in place with each window's final cell states.
    """
    tapes: tuple[list, list] = ([], [])
    scores = tag_scores(tagger, symbols, cell_states, tapes)
    loss, d_scores, d_transitions = _crf_loss(
        scores, tagger.transitions + FORBIDDEN_TRANSITIONS, tags
    )
    gradients = Tagger(
        *map(np.zeros_like, tagger[:3]),
        d_scores.sum(axis=(0, 2))[:, None],
        d_transitions,
    )
    for direction, order in enumerate(DIRECTIONS):
        d_embedded = _backpropagate(
            tagger, gradients, direction, tapes[direction], d_scores[order]
        )
        for row, d_row in zip(gradients.embeddings, d_embedded.swapaxes(0, 1)):
            row += np.bincount(symbols[order].ravel(), d_row.ravel(), len(row))
    return loss / symbols.shape[1], Tagger(
        *(gradient / symbols.shape[1] for gradient in gradients)
    )


def _forward_hidden_states(
    embeddings: np.ndarray,
    weights: np.ndarray,
    symbols: np.ndarray,
    cell_state: np.ndarray,
    tape: list | None,
) -> Iterator[np.ndarray]:
    """Yield one direction's hidden state after each symbol, reusing one buffer. Padding resets the cell state."""
    embedding_dim = len(embeddings)
    hidden_dim = len(cell_state)
    # Each step's input is the character embedding, the previous hidden state, and a constant 1 for the biases.
    inputs = np.zeros((embedding_dim + hidden_dim + 1, symbols.shape[1]), weights.dtype)
    embedded, hidden_state, inputs[-1] = (
        inputs[:embedding_dim],
        inputs[embedding_dim:-1],
        1,
    )
    gates = np.empty((4 * hidden_dim, symbols.shape[1]), weights.dtype)
    cell_tanh = np.empty_like(cell_state)
    (input_gate, forget_gate, output_gate, cell_candidate), sigmoid_gates = (
        np.split(gates, 4),
        gates[: 3 * hidden_dim],
    )
    is_text = symbols != PADDING
    for step_symbols, mask, is_unpadded in zip(symbols, is_text, is_text.all(axis=1)):
        embeddings.take(step_symbols, axis=1, out=embedded, mode="clip")
        # A single tanh call activates all four gates, because (tanh(x) + 1) / 2 = sigmoid(2x).
        np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        if tape is not None:
            cell_tanh = np.empty_like(cell_state)
            tape.append(
                (inputs.copy(), gates.copy(), cell_state.copy(), cell_tanh, mask)
            )
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, cell_candidate, out=cell_candidate)
        if not is_unpadded:
            cell_state *= mask.astype(cell_state.dtype)
        yield np.multiply(
            output_gate, np.tanh(cell_state, out=cell_tanh), out=hidden_state
        )


def _backpropagate(
    tagger: Tagger, gradients: Tagger, direction: int, tape: list, d_scores: np.ndarray
) -> np.ndarray:
    """Backpropagate one direction through time into `gradients`, and return the embedded inputs' gradients."""
    embedding_dim = len(tagger.embeddings)
    d_hidden = 0
    d_cell = 0
    d_embedded = []
    for (inputs, gates, previous_cell, cell_tanh, mask), d_step_scores in zip(
        tape[::-1], d_scores[::-1]
    ):
        input_gate, forget_gate, output_gate, cell_candidate = gates.reshape(
            4, *previous_cell.shape
        )
        gradients.outputs[direction] += d_step_scores @ (output_gate * cell_tanh).T
        d_hidden = d_hidden + tagger.outputs[direction].T @ d_step_scores
        d_cell = (d_cell + d_hidden * output_gate * (1 - cell_tanh**2)) * mask
        d_gates = 2 * gates * (1 - gates)
        d_gates[-len(cell_candidate) :] = 1 - cell_candidate**2
        d_gates *= np.concatenate(
            [
                d_cell * cell_candidate,
                d_cell * previous_cell,
                d_hidden * cell_tanh,
                d_cell * input_gate,
            ]
        )
        gradients.gates[direction] += d_gates @ inputs.T
        d_inputs = tagger.gates[direction].T @ d_gates
        d_hidden = d_inputs[embedding_dim:-1]
        d_cell = d_cell * forget_gate
        d_embedded.append(d_inputs[:embedding_dim])
    return np.stack(d_embedded[::-1])


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients with the scaled forward-backward algorithm."""
    scores = (scores - scores.max(axis=1, keepdims=True)).astype(float)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(tags)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in reversed(range(1, len(tags))):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot_tags = (tags[:, None] == TAGS[:, None]).astype(float)
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(
        axis=0
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(transitions.dtype),
        expected_transitions - observed_transitions,
    )


def _concat_examples(examples: Sequence[LabelledText]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the symbols and tags of all examples, separated by padding.

    If spans overlap or are adjacent, only the first one listed is tagged.
    """
    symbols = [np.array([PADDING])]
    tags = [np.zeros(1, np.uint8)]
    for text, spans in examples:
        symbols.append(np.append(encode_symbols(text), PADDING))
        tags.append(np.zeros(len(text) + 1, np.uint8))
        for kind, start, end in spans:
            if not tags[-1][max(start - 1, 0) : end + 1].any():
                tags[-1][start:end] = INSIDE.start + KINDS.index(kind)
                tags[-1][start] = BEGIN.start + KINDS.index(kind)
    return np.concatenate(symbols), np.concatenate(tags)


@cache
def _symbol_table() -> np.ndarray:
    def classify_character(character: str) -> int:
        character_classes = (
            (str.isupper, UPPER),
            (str.isalpha, LETTER),
            (str.isdigit, DIGIT),
            (str.isspace, SPACE),
        )
        return next(
            (symbol for predicate, symbol in character_classes if predicate(character)),
            OTHER,
        )

    return np.array(
        [
            *range(128),
            *(
                classify_character(chr(code_point))
                for code_point in range(128, 1 << 16)
            ),
        ],
        np.uint8,
    )
