"""A small convolutional text classifier in NumPy, after Kim (2014).

Word vectors pass through filters of several widths. Each filter's strongest response in the text
(max pooling) and the density of its responses feed one logistic unit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from orderflow.llm.words import counts_to_offsets, concat_ranges

# Densities are taken per this many words, and a shorter text counts as this long.
_DENSITY_WORDS = 100


@dataclass(frozen=True)
class Sequences:
    """Texts as rows of embedding slots, several per word; slot 0 has the zero vector.

    Text ``t`` has the rows ``bounds[t]:bounds[t+1]``, which begin and end with enough blank rows
    to keep filters from reaching into another text, and ``lengths[t]`` words.
    """

    slots: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, slots: np.ndarray, lengths: np.ndarray, reach: int) -> "Sequences":
        """Pad the texts, and shorten runs of blank words to ``reach``, the widest filter.

        No filter responds to blanks alone, so the network gives the same result much faster.
        """
        known = np.flatnonzero(slots.any(axis=1))
        texts = np.searchsorted(counts_to_offsets(lengths), known, "right") - 1
        steps = np.minimum(np.diff(known, prepend=-1), reach)
        reached = counts_to_offsets(steps)
        numbers = np.arange(len(lengths) + 1)
        bounds = reached[np.searchsorted(texts, numbers)] + 2 * reach * numbers
        packed = np.zeros((bounds[-1], slots.shape[1]), np.int32)
        packed[reached[1:] - 1 + 2 * reach * texts + reach] = slots[known]
        return cls(packed, bounds, lengths)

    @classmethod
    def join(cls, parts: Sequence["Sequences"]) -> "Sequences":
        """The texts of all parts."""
        return cls(
            np.concatenate([part.slots for part in parts]),
            counts_to_offsets(np.concatenate([np.diff(part.bounds) for part in parts])),
            np.concatenate([part.lengths for part in parts]),
        )

    def take(self, texts: np.ndarray) -> "Sequences":
        """Some of the texts."""
        counts = np.diff(self.bounds)[texts]
        rows = concat_ranges(self.bounds[texts], counts)
        return Sequences(
            self.slots[rows], counts_to_offsets(counts), self.lengths[texts]
        )


@dataclass(frozen=True)
class ForwardPass:
    """The log-odds of a forward pass, and what the backward pass needs of it."""

    log_odds: np.ndarray
    windows: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray


class ConvNet:
    """``filters`` filters of each of the ``widths`` over word vectors of ``size`` numbers."""

    def __init__(self, size: int, widths: Sequence[int], filters: int, seed: int = 0):
        self.reach = max(widths)
        width_of = np.repeat(widths, filters)
        self._within_width = np.arange(self.reach * size)[:, None] < width_of * size
        noise = np.random.default_rng(seed).normal(0.3, 0.5, self._within_width.shape)
        self.kernels = (noise * self._within_width / np.sqrt(width_of)).astype(
            np.float32
        )
        # A filter responds above its floor, which stays positive so that blanks give nothing.
        self.log_floors = np.log(
            np.resize(np.linspace(0.1, 1, filters), len(width_of)), dtype="f4"
        )
        self.output = np.full(2 * len(width_of) + 2, 0.05, np.float32)
        self.output[-2:] = 0, -2

    @property
    def parameters(self) -> list[np.ndarray]:
        """The arrays that training changes, in the order of their slopes."""
        return [self.kernels, self.log_floors, self.output]

    def forward(self, vectors: np.ndarray, texts: Sequences) -> ForwardPass:
        """Score texts from the vector of each of their rows."""
        windows = np.hstack(
            [np.roll(vectors, -shift, axis=0) for shift in range(self.reach)]
        )
        responses = np.maximum(windows @ self.kernels - np.exp(self.log_floors), 0)
        spans = np.maximum(texts.lengths / _DENSITY_WORDS, 1)[:, None]
        peaks = np.maximum.reduceat(responses, texts.bounds[:-1])
        densities = np.add.reduceat(responses, texts.bounds[:-1]) / spans
        pooled = np.hstack(
            [peaks, np.log1p(densities), np.log(spans), np.ones_like(spans)]
        )
        return ForwardPass(pooled @ self.output, windows, responses, pooled)

    def backward(
        self, done: ForwardPass, texts: Sequences, errors: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """The slopes of the parameters and of the vectors, from those of the log-odds."""
        filters = len(self.log_floors)
        counts = np.diff(texts.bounds)
        peaks = done.pooled[:, :filters]
        log_densities = done.pooled[:, filters:-2]
        by_pooled = errors[:, None] * self.output
        by_sum = by_pooled[:, filters:-2] * np.exp(
            -log_densities - done.pooled[:, -2:-1]
        )
        at_peak = done.responses == np.repeat(peaks, counts, axis=0)
        by_peak = by_pooled[:, :filters] / np.add.reduceat(
            at_peak, texts.bounds[:-1], dtype=int
        )
        by_response = (
            by_sum.repeat(counts, axis=0) + by_peak.repeat(counts, axis=0) * at_peak
        )
        by_response = (by_response * (done.responses > 0)).astype(self.kernels.dtype)

        by_window = np.hsplit(by_response @ self.kernels.T, self.reach)
        by_vector = sum(
            np.roll(part, shift, axis=0) for shift, part in enumerate(by_window)
        )
        slopes = [
            done.windows.T @ by_response * self._within_width,
            -by_response.sum(axis=0) * np.exp(self.log_floors),
            errors @ done.pooled,
        ]
        return slopes, by_vector
