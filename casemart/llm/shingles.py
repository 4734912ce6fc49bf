"""Word shingling and Jaccard similarity search within a tile of candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casemart.llm import ragged
from casemart.llm.words import Words

# Extra length of a set's prefix sample, beyond the number of shingles a matching set could lack.
# A larger margin shuffles more data, but can prune sets that contain more boilerplate.
SAMPLE_MARGIN_PERCENT = 10
SIGNATURE_BITS_PER_SHINGLE = 4
# An arbitrary odd multiplier that makes shingle hashes sensitive to word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for texts to match.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``words`` words has
    one shingle, and a text with no words has none. Shingles are stored as 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A similarity needs at least one word, and 1 to 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        remaining = words.remaining()
        hashes = word_hashes.copy()
        for shift in range(1, self.words):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += np.where(
                remaining[:-shift] > shift, word_hashes[shift:], 0
            )
        is_start = remaining >= np.minimum(self.words, words.counts)[words.rows]
        shingles = hashes[is_start].view(np.int64)
        offsets = ragged.lengths_to_offsets(is_start)[words.offsets]

        for row in ragged.iter_rows(shingles, offsets):
            row.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return ragged.to_list_array(
            shingles[is_first[:-1]], ragged.lengths_to_offsets(is_first)[offsets]
        )

    def profiles(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``size``, 128-bit ``digest``, ``sample`` and ``spare`` of each shingle set.

        The sample is used for prefix filtering. It holds the set's smallest shingles: as many as a
        matching set could lack, plus a margin. Each sample in a matching pair therefore contains
        the ``margin`` smallest shingles of the intersection, for its own margin. A set cannot have
        a match if more than ``spare`` of its sampled shingles appear in no other sample.
        """
        shingles, offsets = ragged.flat_values(self.shingle_sets(texts))
        sizes = np.diff(offsets)
        min_overlaps = _ceil_percent(sizes, self.percent)
        margins = _ceil_percent(min_overlaps, SAMPLE_MARGIN_PERCENT)
        min_match_margins = _ceil_percent(
            _ceil_percent(min_overlaps, self.percent), SAMPLE_MARGIN_PERCENT
        )
        sample_sizes = sizes - min_overlaps + margins
        samples = shingles[ragged.ranges(offsets[:-1], sample_sizes)]
        digests = map(xxhash.xxh3_128_digest, ragged.iter_rows(shingles, offsets))
        fields = {
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "sample": ragged.to_list_array(
                samples, ragged.lengths_to_offsets(sample_sizes)
            ),
            "spare": sample_sizes - min_match_margins,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def reached(self, overlap, total_size):
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)


class Tile:
    """Similarity search over the pairs between two chunks of shingle sets, or within one chunk.

    Candidates are pruned with a bitmap filter (Sandes, Teodoro and Melo, 2020). Each shingle
    toggles one bit of its set's signature, chosen by its hash modulo the signature width. Shared
    shingles cancel under XOR, so every differing bit implies a shingle in only one of the two sets.
    This gives an upper bound on the overlap, so few pairs need an exact intersection.
    """

    def __init__(self, rows: pa.RecordBatch, similarity: Similarity):
        self._similarity = similarity
        shingles, offsets = ragged.flat_values(rows["shingles"])
        self._sets = list(ragged.iter_rows(shingles, offsets))
        self._sizes = np.diff(offsets)
        self._set_ids = rows["set_id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        self._chunks = rows["chunk"].to_numpy()
        self._is_diagonal = rows["low_chunk"][0] == rows["high_chunk"][0]
        self._is_guest = rows["is_guest"].to_numpy(zero_copy_only=False)

        width = -(-SIGNATURE_BITS_PER_SHINGLE * self._sizes.max() // 64)
        word_idx, bit_idx = np.divmod(shingles % (64 * width), 64)
        signatures = np.zeros(len(rows) * width, np.uint64)
        flat_idx = ragged.row_numbers(offsets) * width + word_idx
        np.bitwise_xor.at(
            signatures, flat_idx, np.uint64(1) << bit_idx.astype(np.uint64)
        )
        self._signatures = signatures.reshape(-1, width)

    def links(self) -> dict[str, list]:
        """Return all matching pairs with their intersection and union sizes."""
        matches = {"left": [], "right": [], "n_common": [], "n_union": []}
        for left, candidates in self._pairs():
            for right in self._plausible(left, candidates):
                overlap = self._common(left, right)
                total = self._sizes[left] + self._sizes[right]
                if self._similarity.reached(overlap, total):
                    row = (
                        self._set_ids[left],
                        self._set_ids[right],
                        overlap,
                        total - overlap,
                    )
                    for column, value in zip(matches.values(), row):
                        column.append(value)
        return matches

    def merges(self) -> dict[str, np.ndarray]:
        """Return node-to-root label edges for the connected components, at most one per set.

        Pairs already in the same component are skipped, which keeps tiles of near-duplicates fast.
        """
        labels = self._labels.copy()
        for left, candidates in self._pairs():
            candidates = self._plausible(
                left, candidates[labels[candidates] != labels[left]]
            )
            while len(candidates):
                right, candidates = candidates[0], candidates[1:]
                total = self._sizes[left] + self._sizes[right]
                if self._similarity.reached(self._common(left, right), total):
                    min_label, max_label = sorted(labels[[left, right]])
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        changed = labels != self._labels
        return {"node": self._labels[changed], "root": labels[changed]}

    def _pairs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each set in the first chunk with the indices of its candidates.

        Pairs where both sets have ``is_guest`` are skipped; they are compared in their own band.
        """
        first_chunk = np.flatnonzero(self._chunks == self._chunks[0])
        second_chunk = np.flatnonzero(self._chunks != self._chunks[0])
        for left in first_chunk:
            candidates = (
                first_chunk[first_chunk > left] if self._is_diagonal else second_chunk
            )
            yield left, (
                candidates[~self._is_guest[candidates]]
                if self._is_guest[left]
                else candidates
            )

    def _plausible(self, left: int, candidates: np.ndarray) -> np.ndarray:
        differing_bits = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[left]
        )
        totals = self._sizes[left] + self._sizes[candidates]
        max_overlaps = (totals - differing_bits.sum(axis=1, dtype=np.int64)) // 2
        min_sizes = np.minimum(self._sizes[left], self._sizes[candidates])
        return candidates[
            self._similarity.reached(np.minimum(max_overlaps, min_sizes), totals)
        ]

    def _common(self, left: int, right: int) -> int:
        left_set = self._sets[left]
        right_set = self._sets[right]
        return np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )


def _ceil_percent(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the given percentage of each size, rounded up."""
    return -(-sizes * percent // 100)
