"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmarks.

Each word is padded with spaces and represented by its three-character subsequences. An occurrence
is weighted by ``DECAY`` raised to the number of skipped characters, which makes the kernel robust
to character insertions. The kernel is the squared cosine similarity of two such feature vectors.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docferry.llm.arrays import run_start_mask, lengths_to_offsets
from docferry.llm.text import to_code_points

DECAY = 0.6
MAX_SKIPPED = 3

# Number of subsequences per lookup, chosen to keep their weight rows in the CPU cache.
_CHUNK_SIZE = 1024
_WORDS_PER_BATCH = 2048


class Landmarks:
    """Landmark words with precomputed feature vectors for batch kernel evaluation."""

    def __init__(self, words: Sequence[str]):
        self.words = pa.array(words, pa.string())
        batches = list(_iter_subsequences(self.words))
        self._codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _ in batches])
        )
        # The last row is used for subsequences that do not occur in any landmark.
        self._weights = np.zeros((len(self._codes) + 1, len(words)), np.float32)
        for word_indices, codes, weights in batches:
            cells = np.searchsorted(self._codes, codes), word_indices[:, None]
            np.add.at(
                self._weights, cells, weights / _feature_norms(codes, weights)[:, None]
            )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the words and the landmarks."""
        result = np.zeros((len(words), len(self.words)), np.float32)
        for word_indices, values in self._kernel_rows(words):
            result[word_indices] = values
        return result

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of kernel values for each word."""
        result = np.zeros(len(words))
        for word_indices, values in self._kernel_rows(words):
            result[word_indices] = (values * coefficients).sum(axis=1)
        return result

    def nystroem_map(self) -> np.ndarray:
        """Return the map from kernel values to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def _kernel_rows(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        landmark_codes = pa.array(self._codes)
        for word_indices, codes, weights in _iter_subsequences(words):
            row_indices = (
                pc.index_in(codes.ravel(), landmark_codes)
                .fill_null(len(landmark_codes))
                .to_numpy()
            )
            chunks = np.array_split(
                row_indices.reshape(codes.shape), -(-codes.size // _CHUNK_SIZE)
            )
            dot_products = np.concatenate(
                [weights @ self._weights.take(chunk, axis=0) for chunk in chunks]
            )
            yield word_indices, np.square(
                dot_products / _feature_norms(codes, weights)[:, None]
            )


@cache
def _subsequence_patterns(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index triple and weight of each subsequence for a string of the given length."""
    triples = np.array(list(combinations(range(length), 3)))
    triples = triples[triples[:, 2] - triples[:, 0] - 2 <= MAX_SKIPPED]
    return triples.T, np.float32(DECAY) ** (triples[:, 2] - triples[:, 0] - 2).astype(
        np.float32
    )


def _iter_subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence codes, weights) for batches of equal-length words."""
    code_points, lengths = to_code_points(words)
    offsets = lengths_to_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]).tolist():
        (first, second, third), weights = _subsequence_patterns(length + 2)
        same_length = np.flatnonzero(lengths == length)
        for word_indices in np.array_split(
            same_length, -(-len(same_length) // _WORDS_PER_BATCH)
        ):
            padded = np.full((len(word_indices), length + 2), ord(" "), np.int64)
            padded[:, 1:-1] = code_points[
                offsets[word_indices, None] + np.arange(length)
            ]
            codes = (padded << 42).take(first, 1) | (padded << 21).take(second, 1)
            yield word_indices, codes | padded.take(third, 1), weights


def _feature_norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each word's L2 feature norm after summing the weights of identical subsequences."""
    order = np.argsort(codes, axis=1)
    width = codes.shape[1]
    is_run_start = run_start_mask(np.take_along_axis(codes, order, axis=1).ravel())
    is_run_start[::width] = True
    run_starts = np.flatnonzero(is_run_start)
    totals = np.bincount(np.cumsum(is_run_start) - 1, weights.take(order.ravel()))
    word_offsets = np.searchsorted(run_starts, np.arange(0, codes.size, width))
    return np.sqrt(np.add.reduceat(totals * totals, word_offsets)).astype(np.float32)
