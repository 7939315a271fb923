"""Prefix signatures built from token combinations, for exact Jaccard similarity joins.

Two similar sets share a token in their prefixes, the rarest few tokens of each. When even those are
frequent, a single token would produce too many candidates, so the prefix is extended until similar
sets must share a combination of tokens. See Wang et al., "Local Similarity Search for Unstructured
Text" (2016).
"""

from dataclasses import dataclass

import numpy as np

from orderflow.llm.words import GOLDEN_RATIO_64, mix, concat_ranges, run_start_mask

# For each class of frequent tokens: its minimum count-min level (16, 256 and 4,096 sets) and its
# arity, the number of tokens per signature. Rarer tokens form single-token signatures.
FREQUENT_CLASSES = ((5, 2), (9, 2), (13, 2))
_RARE_CELLS = 256


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter in which sets with Jaccard similarity of at least ``percent`` share a signature."""

    percent: int
    classes: tuple[tuple[int, int], ...] = FREQUENT_CLASSES

    def least_overlap(self, size):
        """Return the minimum number of tokens a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)

    def signatures(
        self, tokens: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures, and the maximum set size for which each can be the first match.

        ``tokens`` are hashes in ascending order. Their frequency ``levels`` must be consistent
        across sets, and may be 1 only for a token that is unique to this set.
        """
        size = len(tokens)
        # A pair is matched in the size tier of its smaller set. Tiers start at powers of two.
        tiers = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        hashes, mismatch_counts = map(
            np.concatenate, zip(*(self._tier(tokens, levels, t) for t in tiers))
        )
        return (
            hashes,
            (size - mismatch_counts) * (100 + self.percent) // self.percent - size,
        )

    def _tier(
        self, tokens: np.ndarray, levels: np.ndarray, tier: int
    ) -> tuple[np.ndarray, ...]:
        """Return a tier's signatures, each with the unshared token count if no earlier one matches."""
        cells, arity = self._cells(tokens, levels, tier)
        order = np.argsort(cells, kind="stable")
        tokens = tokens[order]
        levels = levels[order]
        arity = arity[order]
        positions = np.arange(len(tokens))
        cell_start = np.maximum.accumulate(
            np.where(run_start_mask(cells[order]), positions, 0)
        )

        # Sets with no common signature share fewer than ``arity`` tokens per cell, so each
        # additional token in the cell implies one that is missing from the other set.
        signature_ends = np.flatnonzero(positions - cell_start >= arity - 1)
        prefix_ends = signature_ends[
            : len(tokens) - self.least_overlap(len(tokens)) + 1
        ]
        mismatch_counts = np.flatnonzero(levels[prefix_ends] > 1)
        token_indices = prefix_ends[mismatch_counts]
        hashes = mix(tokens[token_indices] + np.uint64(tier))
        for n_combined in range(1, arity.max()):
            needs_token = arity[token_indices] > n_combined
            n_choices = np.where(
                needs_token, token_indices - cell_start[token_indices], 1
            )
            token_indices = concat_ranges(
                np.where(needs_token, cell_start[token_indices], token_indices),
                n_choices,
            )
            hashes, mismatch_counts, needs_token = (
                np.repeat(values, n_choices)
                for values in (hashes, mismatch_counts, needs_token)
            )
            hashes = np.where(
                needs_token,
                mix(hashes * GOLDEN_RATIO_64 + tokens[token_indices]),
                hashes,
            )
        return hashes, mismatch_counts

    def _cells(
        self, tokens: np.ndarray, levels: np.ndarray, tier: int
    ) -> tuple[np.ndarray, ...]:
        """Return each token's cell, numbered in prefix order, and that cell's signature arity.

        Tokens are combined only within a cell. Each class gets as many cells as the tier's smallest
        set allows, which keeps cells small and the number of signatures linear in the set size.
        """
        min_levels = [level for level, _ in self.classes]
        arities = np.array([1, *(arity for _, arity in self.classes)])
        cells_per_class = (self.least_overlap(2**tier) - 1) // max(
            int((arities - 1).sum()), 1
        )
        if cells_per_class == 0:
            return levels.astype(np.int64), np.ones(len(tokens), np.int64)
        classes = np.searchsorted(min_levels, levels, "right")
        hashed_cells = (
            _RARE_CELLS
            + classes * cells_per_class
            + (tokens % np.uint64(cells_per_class)).view(np.int64)
        )
        return np.where(classes == 0, levels, hashed_cells), arities[classes]
