"""The gap-weighted subsequence kernel (Lodhi et al., 2002), evaluated against landmark words."""

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd

from marketpanel.llm.arrays import run_start_mask, runs

_WORD_BATCH_SIZE = 512


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity in [0, 1], based on shared subsequences of ``order`` characters.

    Each skipped character multiplies a subsequence's weight by ``decay``, so an insertion weakens
    a match without eliminating it. Both word boundaries count as characters. The normalised kernel
    is raised to the power ``degree``, which remains a valid kernel and suppresses chance matches.
    """

    order: int = 2
    decay: float = 0.6
    degree: int = 4

    def __post_init__(self):
        if not 1 <= self.order <= 3:
            raise ValueError("order must be 1, 2 or 3")

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode equal-length words as sparse unit vectors: (word index, subsequence, weight)."""
        codepoints = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), "<u4")
        codepoints = codepoints.astype(np.int64).reshape(len(words), -1)
        positions = _subsequence_indices(codepoints.shape[1], self.order)
        keys = sum(
            codepoints[:, column] << 21 * i for i, column in enumerate(positions)
        )
        weights = np.float32(self.decay) ** (positions[-1] - positions[0]).astype(
            np.float32
        )
        sort_idx = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, sort_idx, axis=1).ravel()
        is_run_start = run_start_mask(keys)
        is_run_start[:: len(weights)] = True
        starts = np.flatnonzero(is_run_start)
        word_idx = starts // len(weights)
        weights = np.bincount(is_run_start.cumsum() - 1, weights[sort_idx].ravel())
        return (
            word_idx,
            keys[starts],
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class Landmarks:
    """The words against which the kernel is evaluated in a Nyström approximation."""

    def __init__(self, words: list[str], kernel: SubsequenceKernel):
        self.words, self.kernel = words, kernel
        parts = [
            (row_idx, *kernel.features(batch))
            for row_idx, batch in _batch_by_length(words)
        ]
        self._subsequences = pd.Index(
            sorted({key for part in parts for key in part[2]}), np.int64
        )
        self._vectors = np.zeros((len(self._subsequences) + 1, len(words)), np.float32)
        for row_idx, word_idx, keys, weights in parts:
            self._vectors[self._subsequences.get_indexer(keys), row_idx[word_idx]] = (
                weights
            )

    def similarities(
        self, words: list[str], weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, or its weighted row sums given ``weights``."""
        shape = (len(words), len(self.words)) if weights is None else len(words)
        scores = np.zeros(shape, np.float32)
        for row_idx, batch in _batch_by_length(words):
            word_idx, keys, values = self.kernel.features(batch)
            # Subsequences absent from all landmarks map to the last column and contribute zero.
            vectors = np.zeros((len(batch), len(self._vectors)), np.float32)
            vectors[word_idx, self._subsequences.get_indexer(keys)] = values
            kernel_values = cosines = vectors @ self._vectors
            for _ in range(self.kernel.degree - 1):
                kernel_values = kernel_values * cosines
            scores[row_idx] = (
                kernel_values if weights is None else kernel_values @ weights
            )
        return scores

    def whitening(self) -> np.ndarray:
        """Return the whitening matrix that maps landmark similarities to features.

        Inner products of these features approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self.words).astype(float)
        )
        mask = eigenvalues > 1e-4
        return (eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])).astype(np.float32)


@cache
def _subsequence_indices(letters: int, order: int) -> np.ndarray:
    return np.array(list(combinations(range(letters), order))).T


def _batch_by_length(words: list[str]):
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    sort_idx = np.argsort(lengths)
    for start, count in zip(*runs(lengths[sort_idx])):
        for batch_start in range(start, start + count, _WORD_BATCH_SIZE):
            row_idx = sort_idx[
                batch_start : min(batch_start + _WORD_BATCH_SIZE, start + count)
            ]
            yield row_idx, [words[i] for i in row_idx.tolist()]
