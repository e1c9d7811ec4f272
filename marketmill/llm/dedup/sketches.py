"""Shingle sets and their parity sketches.

Every shingle flips one bit of its document's sketch. Shared shingles cancel, so the Hamming distance of two sketches
is at most the size of the sets' symmetric difference. A sketch consists of 64-bit segments, and sets that differ in
``d`` shingles differ in at most ``d`` segments: by the pigeonhole principle, all the others are equal.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.errors import InvalidRequestError
from marketmill.llm.core import arrays
from marketmill.llm.core.words import TokenizedTexts, window_hashes, window_ids

# Use twice as many segments as the pigeonhole principle requires, so a document can skip its most frequent ones.
_SEGMENTS_PER_DIFFERENCE = 2
_MIN_SEGMENTS = 16

_MIN_BAND_RATIO = Fraction(5, 4)
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if their sets of ``shingle_words``-word shingles have a Jaccard index >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InvalidRequestError(
                f"shingles need a word or more and a threshold above 0 and up to 1, not {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def largest_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set of each size and a similar set."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can be similar to a set of each size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-sizes * numerator // denominator)

    def band_tops(self, sizes: np.ndarray) -> np.ndarray:
        """Return the upper bound of each size's band. Similar sets fall in the same band or in adjacent bands."""
        growth_factor = max(1 / self.ratio**2, _MIN_BAND_RATIO)
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(math.ceil(upper_bounds[-1] * growth_factor), _MAX_SET_SIZE)
            )
        return np.array(upper_bounds)[np.searchsorted(upper_bounds, sizes)]

    def segments(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return the number of sketch segments for each size band, given its upper bound."""
        return np.maximum(
            _SEGMENTS_PER_DIFFERENCE * (self.largest_difference(upper_bounds) + 1),
            _MIN_SEGMENTS,
        )


class ShingleSets:
    """The distinct shingles of a batch of texts, after ASCII lowercasing.

    Text ``t`` has ``sizes[t]`` shingles, starting at ``offsets[t]``. Their ``ids`` are collision-free but local to this
    instance, while their ``hashes`` are stable across tasks. A text with fewer than ``width`` words is one shingle.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        words = TokenizedTexts(pc.ascii_lower(texts))
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        text_starts = arrays.offsets_of(padded_lengths)[:-1]
        padded_ids = np.zeros(padded_lengths.sum(), np.int64)
        padded_ids[arrays.concat_ranges(text_starts, words.counts)] = words.ids + 1
        word_hashes = np.insert(arrays.hash_strings(words.vocabulary), 0, 0)

        shingle_counts = np.maximum(padded_lengths - width + 1, 0)
        starts = arrays.concat_ranges(text_starts, shingle_counts)
        text_indices = arrays.parent_indices(shingle_counts)
        unique_indices, ids = arrays.unique_rows(window_ids(padded_ids, width)[starts])
        pairs = np.sort(text_indices * len(unique_indices) + ids)
        text_indices, self.ids = np.divmod(
            pairs[arrays.find_runs(pairs)[0]], max(len(unique_indices), 1)
        )
        self.hashes = window_hashes(word_hashes[padded_ids], width)[
            starts[unique_indices]
        ][self.ids]
        self.sizes = np.bincount(text_indices, minlength=len(padded_lengths))
        self.offsets = arrays.offsets_of(self.sizes)
        self._held = np.zeros(len(unique_indices), bool)

    def places(self, text_indices: np.ndarray) -> np.ndarray:
        """Return the positions of the given texts' shingles in ``ids`` and ``hashes``."""
        return arrays.concat_ranges(
            self.offsets[text_indices], self.sizes[text_indices]
        )

    def intersections(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the number of shingles that each of the other texts shares with the given text."""
        if not len(other_indices):
            return np.zeros(0, np.int64)
        shingle_ids = self.ids[self.offsets[text_index] : self.offsets[text_index + 1]]
        self._held[shingle_ids] = True
        is_shared = self._held[self.ids[self.places(other_indices)]]
        self._held[shingle_ids] = False
        return np.add.reduceat(
            is_shared, arrays.offsets_of(self.sizes[other_indices])[:-1], dtype=np.int64
        )

    def sketches(
        self, text_indices: np.ndarray, segment_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the concatenated sketches of the given texts, with ``segment_counts`` segments each.

        Returns each segment's parity bits and checksum, the XOR of its shingles' full hashes. Without the checksum,
        segments containing only two or three shingles would often collide.
        """
        hashes = self.hashes[self.places(text_indices)]
        sketch_indices = arrays.parent_indices(self.sizes[text_indices])
        offsets = arrays.offsets_of(segment_counts)
        segment_indices = offsets[sketch_indices] + arrays.hash_to_bucket(
            hashes, segment_counts[sketch_indices]
        )
        parity_bits, checksums = np.zeros((2, offsets[-1]), np.uint64)
        np.bitwise_xor.at(
            parity_bits, segment_indices, np.uint64(1) << (hashes & np.uint64(63))
        )
        np.bitwise_xor.at(checksums, segment_indices, hashes)
        return parity_bits, checksums


class SegmentKeys(NamedTuple):
    """Flattened join keys. Sketch ``s`` belongs to text ``texts[s]`` and spans the next ``segments[s]`` ``keys``."""

    texts: np.ndarray
    segments: np.ndarray
    keys: np.ndarray


def compute_segment_keys(
    shingle_sets: ShingleSets, similarity: SimilarityConfig
) -> SegmentKeys:
    """Compute each set's segment join keys for its size band, and for the band below if a match could fall there."""
    text_indices = np.flatnonzero(shingle_sets.sizes)
    own_bands = similarity.band_tops(shingle_sets.sizes[text_indices])
    lower_bands = similarity.band_tops(
        similarity.smallest_partner(shingle_sets.sizes[text_indices])
    )
    text_indices = np.append(text_indices, text_indices[lower_bands < own_bands])
    bands = np.append(own_bands, lower_bands[lower_bands < own_bands])
    segment_counts = similarity.segments(bands)
    keys = arrays.hash_rows(
        arrays.concat_ranges(bands << 32, segment_counts),
        *shingle_sets.sketches(text_indices, segment_counts),
    )
    return SegmentKeys(text_indices, segment_counts, keys)
