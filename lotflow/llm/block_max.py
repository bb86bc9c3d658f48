"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Examples
are reordered so that similar ones are adjacent, then split into blocks. A query scans the short
posting lists of its terms in full, since computing upper bounds for them would cost as much. Long
posting lists are stored per block along with their maximum weight in each, which gives an upper
bound on their contribution to any score in the block. A query evaluates the blocks with the
highest bounds first, then prunes the remaining blocks that cannot change its top-k result.
"""

from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np

from lotflow.llm.batches import lengths_to_offsets, split_by_weight, ranges

# Similarities are rounded to this many decimals so that summation order cannot break ties.
DECIMALS = 9
# A posting list is long if it covers more than 1/N of the examples, where N is this value.
_LONG_POSTING_LIST_THRESHOLD = 12
# Number of blocks a query evaluates before pruning starts.
_INITIAL_BLOCKS = 4
_LANES_PER_NEIGHBOUR = 16
# Number of scores and weights held in memory per query batch.
_BATCH_CELLS = 1 << 20


class Vectors(NamedTuple):
    """Sparse vectors with positive weights, stored contiguously in a CSR-like layout."""

    terms: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def join(cls, parts: Iterable["Vectors"]) -> "Vectors":
        """Concatenate the vectors of all `parts` in order."""
        empty = cls(np.zeros(0, np.int32), np.zeros(0), np.zeros(0, int))
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def owners(self) -> np.ndarray:
        """Return the index of the vector that each entry belongs to."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Select vectors by row index."""
        entries = ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return Vectors(self.terms[entries], self.weights[entries], self.lengths[rows])

    def keep(self, mask: np.ndarray) -> "Vectors":
        """Filter entries by a boolean mask, preserving the number of vectors."""
        lengths = np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.lengths)])
        return Vectors(self.terms[mask], self.weights[mask], lengths)

    def squares(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return np.bincount(self.owners(), self.weights**2, len(self.lengths)).astype(
            float
        )

    def normalised(self) -> "Vectors":
        """Return the vectors scaled to unit L2 norm."""
        return self._replace(
            weights=self.weights / np.sqrt(self.squares())[self.owners()]
        )


class Neighbours(NamedTuple):
    """Per-query results: nearest `examples`, their `similarities`, and a `blocks_opened` count."""

    examples: np.ndarray
    similarities: np.ndarray
    blocks_opened: np.ndarray


class _Block(NamedTuple):
    """Long posting lists for the positions in `places`, as one row of `weights` per term."""

    places: slice
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, examples: Vectors, start: int) -> "_Block":
        terms, rows = np.unique(examples.terms, return_inverse=True)
        weights = np.zeros((len(terms), len(examples.lengths)))
        weights[rows, examples.owners()] = examples.weights
        return cls(slice(start, start + len(examples.lengths)), terms, weights)


class _ShortLists(NamedTuple):
    """Short posting lists, with each term's positions (`places`) delimited by offsets (`bounds`).

    Postings are sorted by their weight before `scales` is applied. Most postings of a term share
    that weight, so weights are run-length encoded. The positions of a list are copied as one
    contiguous byte range, which is much faster than fancy indexing.
    """

    scales: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    run_bounds: np.ndarray
    run_weights: np.ndarray
    run_lengths: np.ndarray

    @classmethod
    def of(
        cls, examples: Vectors, scales: np.ndarray, order: np.ndarray, n_terms: int
    ) -> "_ShortLists":
        term_order = np.lexsort((examples.weights, examples.terms))
        index_dtype = np.min_scalar_type(len(order))
        terms = examples.terms[term_order]
        weights = examples.weights[term_order]
        is_run_start = np.ones(len(terms), bool)
        is_run_start[1:] = (terms[1:] != terms[:-1]) | (weights[1:] != weights[:-1])
        return cls(
            scales[order],
            lengths_to_offsets(np.bincount(terms, minlength=n_terms)),
            np.repeat(np.argsort(order).astype(index_dtype), examples.lengths)[
                term_order
            ],
            lengths_to_offsets(np.bincount(terms[is_run_start], minlength=n_terms)),
            weights[is_run_start],
            np.diff(np.flatnonzero(is_run_start), append=len(terms)).astype(
                index_dtype
            ),
        )

    def products(self, queries: Vectors) -> np.ndarray:
        """Return the dot product over the short-list terms for each query and position."""
        byte_offsets = (
            self.bounds[queries.terms + side] * self.places.itemsize for side in (0, 1)
        )
        byte_slices = map(slice, *(offsets.tolist() for offsets in byte_offsets))
        posting_lists = map(
            memoryview(self.places.view(np.uint8)).__getitem__, byte_slices
        )

        n_runs = self.run_bounds[queries.terms + 1] - self.run_bounds[queries.terms]
        runs = ranges(self.run_bounds[queries.terms], n_runs)
        run_scores = np.repeat(queries.weights, n_runs) * self.run_weights[runs]
        lengths = self.run_lengths[runs]
        starts = lengths_to_offsets(n_runs)[lengths_to_offsets(queries.lengths)]

        products = np.empty((len(queries.lengths), len(self.scales)))
        for row, n_lists, query_runs in zip(
            products, queries.lengths, map(slice, starts, starts[1:])
        ):
            positions = np.frombuffer(
                b"".join(islice(posting_lists, n_lists)), self.places.dtype
            )
            sums = np.bincount(
                positions,
                np.repeat(run_scores[query_runs], lengths[query_runs]),
                len(row),
            )
            np.multiply(sums, self.scales, out=row)
        return products


class BlockMaxIndex:
    """An inverted index over example vectors. Every term of every example is indexed.

    If `scales` is given, each example is treated as multiplied by its scale factor.
    """

    def __init__(
        self,
        examples: Vectors,
        n_terms: int,
        block_size: int = 256,
        scales: np.ndarray | None = None,
    ):
        scales = np.ones(len(examples.lengths)) if scales is None else scales
        doc_freqs = np.bincount(examples.terms, minlength=n_terms)
        is_long = doc_freqs * _LONG_POSTING_LIST_THRESHOLD > len(examples.lengths)
        self._long_numbers = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(
            np.int32
        )
        long, short = self._divide(examples)
        long = long._replace(weights=long.weights * np.repeat(scales, long.lengths))

        clusters = _cluster_examples(long, block_size)
        self._examples = np.concatenate([np.zeros(0, int), *clusters])
        self._firsts = lengths_to_offsets(
            np.array([len(cluster) for cluster in clusters], int)
        )[:-1]
        self._short = _ShortLists.of(short, scales, self._examples, n_terms)
        self._blocks = [
            _Block.of(long.take(cluster), start)
            for cluster, start in zip(clusters, self._firsts)
        ]
        self._maxima = np.zeros((is_long.sum(), len(clusters)))
        for block_id, block in enumerate(self._blocks):
            self._maxima[block.terms, block_id] = block.weights.max(axis=1)

    def nearest(self, queries: Vectors, k: int) -> Neighbours:
        """Return each query's top `k` examples by positive dot product, in descending order.

        Ties go to the lower example index. Unfilled result slots have similarity 0.
        """
        n_queries = len(queries.lengths)
        cells_per_query = len(self._examples) + len(self._maxima)
        result = Neighbours(
            np.full((n_queries, k), -1),
            np.zeros((n_queries, k)),
            np.zeros(n_queries, int),
        )
        if self._blocks:
            for rows in split_by_weight(
                np.full(n_queries, cells_per_query), _BATCH_CELLS
            ):
                self._search(
                    queries.take(rows), Neighbours(*(field[rows] for field in result))
                )
        return result

    def _divide(self, vectors: Vectors) -> tuple[Vectors, Vectors]:
        """Split into long-list entries, with terms remapped to list ids, and short-list entries."""
        list_ids = self._long_numbers[vectors.terms]
        return vectors._replace(terms=list_ids).keep(list_ids >= 0), vectors.keep(
            list_ids < 0
        )

    def _search(self, queries: Vectors, result: Neighbours) -> None:
        (long, short), k = self._divide(queries), result.examples.shape[1]
        scores = self._short.products(short)
        weights = np.zeros((len(scores), len(self._maxima)))
        weights[long.owners(), long.terms] = long.weights
        max_gains = weights @ self._maxima
        upper_bounds = np.maximum.reduceat(scores, self._firsts, axis=1) + max_gains

        def score_blocks(mask: np.ndarray) -> None:
            result.blocks_opened[:] += mask.sum(axis=1)
            for block, rows in zip(self._blocks, map(np.flatnonzero, mask.T)):
                scores[rows, block.places] += (
                    weights[rows].take(block.terms, 1) @ block.weights
                )

        is_initial = np.argsort(-upper_bounds).argsort() < _INITIAL_BLOCKS
        score_blocks(is_initial & (max_gains > 0))
        score_blocks(
            ~is_initial
            & (max_gains > 0)
            & (upper_bounds > _top_k_lower_bound(scores, k))
        )
        rows, positions = np.divmod(
            np.flatnonzero(scores > _top_k_lower_bound(scores, k)), scores.shape[1]
        )
        _select_top_k(
            result,
            rows,
            self._examples[positions],
            scores[rows, positions].round(DECIMALS),
        )


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a non-negative threshold per row that all positive top-`k` scores and ties exceed.

    Positions are assigned round-robin to lanes. The `k`-th largest lane maximum is a valid lower
    bound because the best `k` lanes contain `k` scores at least that high.
    """
    n_lanes = min(_LANES_PER_NEIGHBOUR * k, scores.shape[1])
    remainder, striped = np.hsplit(scores, [scores.shape[1] % n_lanes])
    lane_maxima = np.hstack(
        [remainder, striped.reshape(len(scores), -1, n_lanes).max(axis=1)]
    )
    return np.maximum(np.sort(lane_maxima)[:, -k:][:, :1] - 2 * 10.0**-DECIMALS, 0)


def _select_top_k(
    result: Neighbours, rows: np.ndarray, examples: np.ndarray, scores: np.ndarray
):
    """Write each row's top-k candidates into `result`. Candidates must be sorted by row."""
    order = np.lexsort((examples, -scores, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    in_top_k = ranks < result.examples.shape[1]
    result.examples[rows[in_top_k], ranks[in_top_k]] = examples[order][in_top_k]
    result.similarities[rows[in_top_k], ranks[in_top_k]] = scores[order][in_top_k]


def _cluster_examples(examples: Vectors, max_size: int) -> list[np.ndarray]:
    """Group similar examples into clusters of at most `max_size` to keep block maxima tight.

    Clusters are split recursively at the mean weight of their highest-variance term.
    """
    stack = [np.arange(len(examples.lengths))]
    clusters = []
    while stack:
        members = stack.pop()
        if len(members) > max_size:
            vectors = examples.take(members)
            sums, squares = (
                np.bincount(vectors.terms, vectors.weights**n, 1) for n in (1, 2)
            )
            is_split_term = vectors.terms == np.argmax(squares - sums**2 / len(members))
            weights = np.bincount(
                vectors.owners(), vectors.weights * is_split_term, len(members)
            )
            min_size = max(max_size // 3, 1)
            split_index = np.clip(
                np.sum(weights <= weights.mean()), min_size, len(members) - min_size
            )
            stack += np.split(members[np.argsort(weights)], [split_index])
        elif len(members):
            clusters.append(members)
    return clusters
