"""Blocks of the sparse document-by-shingle matrix, and task-local block multiplication."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docferry.llm.arrays import (
    run_start_mask,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    ranges,
    runs,
)
from docferry.llm.batches import iter_slices
from docferry.llm.components import union_components
from docferry.llm.text import Words

# Row and entry limits for each chunk that is multiplied with a block.
_CHUNK_ROWS = 256
_CHUNK_ENTRIES = 1 << 16
# A column with more entries in a block than this is cheaper to multiply in dense form.
_DENSE_THRESHOLD = 24
_RESULTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over ``width``-word shingles, with bounds derived from set sizes.

    The bounds use exact integer arithmetic on NumPy arrays.
    """

    width: int
    threshold: Fraction

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes (flattened) and the count per text."""
        words = Words.of(pc.ascii_lower(texts))
        is_complete = (
            words.positions() + 1 >= np.minimum(words.counts, self.width)[words.owners]
        )
        hashes = words.window_hashes(self.width)[is_complete]
        text_indices = words.owners[is_complete]
        for start, length in zip(*runs(text_indices)):
            hashes[start : start + length].sort()
        is_first = run_start_mask(hashes) | run_start_mask(text_indices)
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with any similar set, which is also that set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def holds(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        union_sizes = size_sums - overlaps
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


class Row(NamedTuple):
    """A document's matrix row, routed to a block as a member or, if ``visiting``, as a probe."""

    columns: np.ndarray
    block: int
    visiting: bool
    id: int
    copies: int = 1


class Block:
    """A subset of the matrix rows, stored by column."""

    def __init__(self, rows: Sequence[Row]):
        self.ids, self.sizes, columns = _flatten_rows(rows)
        order = np.argsort(columns)
        self._rows = parent_indices(self.sizes)[order]
        self._starts, self._counts = runs(columns[order])
        self._columns = columns[order][self._starts]
        dense_cols = np.flatnonzero(self._counts > _DENSE_THRESHOLD)
        self._dense_place = np.full(len(self._columns), -1)
        self._dense_place[dense_cols] = np.arange(len(dense_cols))
        self._dense = np.zeros((len(dense_cols), len(rows)), np.float32)
        self._dense[
            parent_indices(self._counts[dense_cols]), self._rows_in(dense_cols)
        ] = 1

    def _rows_in(self, col_idx: np.ndarray) -> np.ndarray:
        return self._rows[ranges(self._starts[col_idx], self._counts[col_idx])]

    def overlaps(self, sizes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Count shared shingles per pair by multiplying the given rows by this block's transpose."""
        col_idx = lookup_sorted(
            self._columns, np.arange(len(self._columns)), columns, -1
        )
        row_idx = parent_indices(sizes)[col_idx >= 0]
        col_idx = col_idx[col_idx >= 0]
        is_dense = self._dense_place[col_idx] >= 0
        dense = np.zeros((len(sizes), len(self._dense)), np.float32)
        dense[row_idx[is_dense], self._dense_place[col_idx[is_dense]]] = 1
        product = (dense @ self._dense).astype(np.int64)
        row_idx = row_idx[~is_dense]
        col_idx = col_idx[~is_dense]
        flat_idx = np.repeat(
            row_idx * len(self.ids), self._counts[col_idx]
        ) + self._rows_in(col_idx)
        return product + np.bincount(flat_idx, minlength=product.size).reshape(
            product.shape
        )


def multiply_blocks(
    similarity: Similarity, with_itself: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    """Multiply each block with its probe rows, and optionally itself, yielding (id, other) edges.

    Batches must hold (block, visiting, id, text), sorted by block and visiting. Probe rows are
    streamed. The edges form the same connected components as the full set of similar pairs, with
    at most one edge per row.
    """
    edges = (
        edge
        for _, rows in groupby(_rows(similarity, batches), attrgetter("block"))
        for edge in _find_links(similarity, with_itself, rows)
    )
    return _to_column_batches(("id", "other"), edges)


def count_partners(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, object]]:
    """Multiply each block with itself and its probe rows, yielding neighbor counts (id, partners).

    Batches must hold (block, visiting, id, copies, text), sorted by block and visiting. Each
    neighbor is weighted by its ``copies``.
    """
    counts = (
        count
        for _, rows in groupby(_rows(similarity, batches), attrgetter("block"))
        for count in _count_neighbors(similarity, rows)
    )
    return _to_column_batches(("id", "partners"), counts)


def _to_column_batches(
    names: Sequence[str], results: Iterable[tuple]
) -> Iterator[dict[str, object]]:
    for batch in batched(results, _RESULTS_PER_BATCH):
        yield dict(zip(names, zip(*batch)))


def _rows(similarity: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            columns, sizes = similarity.shingles(batch["text"][row_slice])
            metadata = batch[row_slice].drop_columns("text").to_pydict().values()
            yield from map(
                Row, np.split(columns, lengths_to_offsets(sizes)[1:-1]), *metadata
            )


def _find_links(
    similarity: Similarity, with_itself: bool, rows: Iterable[Row]
) -> Iterator[tuple[int, int]]:
    for is_probe, group in groupby(rows, attrgetter("visiting")):
        if not is_probe:
            members = list(group)
            block = Block(members)
            roots = np.arange(len(members))
            group = members if with_itself else []
        for chunk in _chunk_rows(group):
            ids, sizes, columns = _flatten_rows(chunk)
            is_match = similarity.holds(
                block.overlaps(sizes, columns), sizes[:, None] + block.sizes
            )
            first_match = is_match.argmax(axis=1)
            chunk_rows, block_rows = np.nonzero(is_match)
            union_components(roots, first_match[chunk_rows], block_rows)
            if is_probe:
                has_match = is_match.any(axis=1)
                yield from zip(
                    ids[has_match].tolist(),
                    block.ids[roots[first_match[has_match]]].tolist(),
                )
    is_non_root = roots != np.arange(len(roots))
    yield from zip(
        block.ids[is_non_root].tolist(), block.ids[roots[is_non_root]].tolist()
    )


def _count_neighbors(
    similarity: Similarity, rows: Iterable[Row]
) -> Iterator[tuple[int, int]]:
    for is_probe, group in groupby(rows, attrgetter("visiting")):
        if not is_probe:
            group = list(group)
            block = Block(group)
            copies = np.array([row.copies for row in group])
            # Start negative to cancel out each row's match with itself.
            neighbor_counts = -copies
        for chunk in _chunk_rows(group):
            ids, sizes, columns = _flatten_rows(chunk)
            is_match = similarity.holds(
                block.overlaps(sizes, columns), sizes[:, None] + block.sizes
            )
            neighbor_counts += [row.copies for row in chunk] @ is_match
            if is_probe:
                yield from zip(ids.tolist(), (is_match @ copies).tolist())
    yield from zip(block.ids.tolist(), neighbor_counts.tolist())


def _chunk_rows(rows: Iterable[Row]) -> Iterator[list[Row]]:
    chunk, n_entries = [], 0
    for row in rows:
        chunk.append(row)
        n_entries += len(row.columns)
        if len(chunk) == _CHUNK_ROWS or n_entries >= _CHUNK_ENTRIES:
            yield chunk
            chunk, n_entries = [], 0
    if chunk:
        yield chunk


def _flatten_rows(rows: Sequence[Row]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array([row.id for row in rows])
    sizes = np.array([len(row.columns) for row in rows])
    return ids, sizes, np.concatenate([row.columns for row in rows])
