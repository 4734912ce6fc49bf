"""Exact top-k inner product search between two blocks of integer vectors.

This follows LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Candidates are bucketed by norm and
scanned in descending norm order. A query's score threshold, divided by the largest product that
the norms allow, gives the minimum cosine similarity for a candidate in that bucket:

- above 1, this bucket and all later ones are skipped;
- near 1, candidates are pruned by direction, using the query's largest coordinates;
- otherwise, candidates are pruned by norm.

Exact inner products are then computed for the remaining candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from casemart.llm import ragged

NO_SCORE = np.iinfo(np.int64).min
MAX_SCORE = np.iinfo(np.int64).max
# A bucket ends when the norm drops below this fraction of its largest, subject to the row limits.
BUCKET_LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS, MAX_BUCKET_ROWS = 32, 1024
QUERIES_PER_STEP = 256
# Coordinate pruning is tried at or above this cosine, and used if it leaves at most this fraction
# of a bucket.
COORDINATE_COSINE = 0.8
COORDINATE_SHARE = 1 / 8
FOCUS_COORDINATES = 4
# Tolerance on every floating-point bound, so that rounding never prunes a valid result.
_EPSILON = 1e-6

# Query row indices, candidate row indices, and their inner products.
Scored = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: pa.ListArray, width: int) -> "Vectors":
        """Build from Arrow arrays, zero-padding each vector to ``width`` dimensions."""
        flat, offsets = ragged.flat_values(vectors)
        values = np.zeros((len(ids), width), np.int64)
        values[np.arange(width) < np.diff(offsets)[:, None]] = flat
        return cls(ids.to_numpy(), values)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows])

    @cached_property
    def floats(self) -> np.ndarray:
        return self.values.astype(np.float64)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.linalg.norm(self.floats, axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.floats / np.maximum(self.lengths, 1)[:, None]

    @cached_property
    def coordinate_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Row indices sorted by each coordinate, and the sorted values, as two flat arrays.

        Coordinate ``c`` is offset by ``4 * c``, so that one binary search covers all coordinates.
        """
        shifted = self.directions.T + 4 * np.arange(self.values.shape[1])[:, None]
        return np.argsort(shifted).ravel(), np.sort(shifted).ravel()


class Search:
    """Tracks the top ``k`` ``scores`` and their ``ids`` for each query, highest score first.

    Scores below a query's lower bound in ``floors`` are ignored. Empty slots hold NO_SCORE.
    """

    def __init__(
        self, queries: Vectors, k: int, floors: np.ndarray | int, skip_own_id: bool
    ):
        self._queries = queries
        self._floors = floors
        self._skip_own_id = skip_own_id
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.products_computed = 0

    def scan(self, candidates: Vectors) -> "Search":
        for bucket in _bucket_by_norm(candidates):
            thresholds = np.maximum(self._floors, self.scores[:, -1])
            upper_bounds = np.maximum(
                self._queries.lengths * bucket.lengths[0], _EPSILON
            )
            cosines = thresholds / upper_bounds * (1 - _EPSILON)
            active_rows = np.flatnonzero(cosines <= 1)
            if not len(active_rows):
                break
            # Batch queries with similar cosine thresholds, as they scan similar candidates.
            active_rows = active_rows[np.argsort(cosines[active_rows])]
            for rows in np.array_split(
                active_rows, -(-len(active_rows) // QUERIES_PER_STEP)
            ):
                handled, scored = self._by_coordinates(rows, cosines[rows], bucket)
                self._admit(scored, thresholds, bucket)
                rest = rows[~handled]
                if len(rest):
                    scored = self._by_length(
                        rest, cosines[rest].min(), thresholds[rest], bucket
                    )
                    self._admit(scored, thresholds, bucket)
        return self

    def _by_coordinates(
        self, rows: np.ndarray, cosines: np.ndarray, bucket: Vectors
    ) -> tuple[np.ndarray, Scored]:
        """Return a mask of the queries handled by coordinate pruning, and their scored candidates.

        The angles from two vectors to any axis differ by at most the angle between the vectors.
        """
        handled = cosines >= COORDINATE_COSINE
        if not handled.any():
            return handled, (rows[:0], rows[:0], rows[:0])
        directions = self._queries.directions[rows]
        top_dims = np.argsort(-np.abs(directions))[:, :FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(directions, top_dims, 1).clip(-1, 1))
        max_angles = np.arccos(cosines.clip(-1, 1))[:, None]
        lower = np.cos(np.minimum(angles + max_angles, np.pi)) - _EPSILON
        upper = np.cos(np.maximum(angles - max_angles, 0)) + _EPSILON

        sorted_rows, sorted_values = bucket.coordinate_lists
        starts, ends = np.searchsorted(
            sorted_values, (4 * top_dims + [lower, upper])[:, :, 0]
        )
        handled &= ends - starts <= COORDINATE_SHARE * len(bucket)
        counts = np.where(handled, ends - starts, 0)
        query_idx = np.repeat(np.arange(len(rows)), counts)
        matches = sorted_rows[ragged.ranges(starts, counts)]

        coords = bucket.directions[matches[:, None], top_dims[query_idx]]
        feasible = ((coords >= lower[query_idx]) & (coords <= upper[query_idx])).all(
            axis=1
        )
        query_idx = rows[query_idx[feasible]]
        matches = matches[feasible]
        return handled, (
            query_idx,
            matches,
            self._multiply(np.vecdot, query_idx, bucket, matches),
        )

    def _by_length(
        self,
        rows: np.ndarray,
        min_cosine: float,
        thresholds: np.ndarray,
        bucket: Vectors,
    ) -> Scored:
        """Return the top scores among candidates whose norm is large enough for ``min_cosine``."""
        eligible = slice(
            np.count_nonzero(bucket.lengths >= min_cosine * bucket.lengths[0])
        )
        scores = self._multiply(
            lambda left, right: left @ right.T, rows, bucket, eligible
        )
        if self._skip_own_id:
            scores[self._queries.ids[rows, None] == bucket.ids[eligible]] = NO_SCORE
        k = self.scores.shape[1]
        if scores.shape[1] > k and (thresholds == NO_SCORE).any():
            thresholds = np.maximum(thresholds, np.partition(scores, -k)[:, -k])
        query_idx, matches = np.nonzero(scores >= thresholds[:, None])
        return rows[query_idx], matches, scores[query_idx, matches]

    def _multiply(
        self, product_fn, rows: np.ndarray, bucket: Vectors, matches
    ) -> np.ndarray:
        """Compute exact inner products, using floats if no sum can round and Python ints if not."""
        queries = self._queries
        if queries.lengths[rows].max(initial=0) * bucket.lengths[0] < 2**52:
            scores = product_fn(queries.floats[rows], bucket.floats[matches])
        else:
            left = queries.values[rows].astype(object)
            right = bucket.values[matches].astype(object)
            scores = product_fn(left, right).clip(int(NO_SCORE) + 1, int(MAX_SCORE))
        self.products_computed += scores.size
        return scores.astype(np.int64)

    def _admit(self, scored: Scored, thresholds: np.ndarray, bucket: Vectors) -> None:
        rows, matches, scores = scored
        ids = bucket.ids[matches]
        loses_tie = (scores == self.scores[rows, -1]) & (ids >= self.ids[rows, -1])
        is_self_match = self._skip_own_id & (ids == self._queries.ids[rows])
        accepted = (scores >= thresholds[rows]) & ~loses_tie & ~is_self_match

        k = self.scores.shape[1]
        changed = np.unique(rows[accepted])
        rows = np.concatenate([np.repeat(changed, k), rows[accepted]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[accepted]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[accepted]])
        order = np.lexsort([ids, ~scores, rows])
        top_k = order[np.searchsorted(rows[order], changed)[:, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[top_k], ids[top_k]


def _bucket_by_norm(candidates: Vectors) -> Iterator[Vectors]:
    order = np.lexsort([candidates.ids, -candidates.lengths])
    neg_norms = -candidates.lengths[order]
    start = 0
    while start < len(order):
        boundary = np.searchsorted(
            neg_norms, BUCKET_LENGTH_RATIO * neg_norms[start], side="right"
        )
        end = np.clip(boundary, start + MIN_BUCKET_ROWS, start + MAX_BUCKET_ROWS)
        yield candidates[order[start:end]]
        start = end
