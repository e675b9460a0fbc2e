"""Word shingle sets and their partition-based signatures for set similarity joins. Runs on executors."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.workers import lengths_to_offsets, concat_ranges, split_words

_BAND_LIMITS = 1 << np.arange(48)
_SHINGLES_PER_PRODUCT = 2048
_LOW_32_BITS_MASK = 0xFFFFFFFF


class ShingleSets:
    """The distinct `width`-word shingles of each text, after ASCII lowercasing.

    A text with fewer than `width` words yields a single shingle; a text with no words yields none.
    `members` stores the concatenated sets as integer ids, which are equal only for identical shingles.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        # Pad each text so that a short one still yields one full-width shingle.
        padded = np.insert(
            words.codes, np.repeat(words.offsets[1:], width), len(words.vocabulary)
        )
        starts = concat_ranges(
            words.offsets[:-1] + width * np.arange(len(texts)), n_shingles
        )
        packed = np.sort(
            np.repeat(np.arange(len(texts)) << 32, n_shingles)
            | _canonical_shingle_starts(padded, starts, width)
        )
        packed = packed[np.diff(packed, prepend=-1) != 0]

        self.owners = packed >> 32
        self.members = packed & _LOW_32_BITS_MASK
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self._vocabulary = words.vocabulary
        self._codes = padded
        self._width = width

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle in `members`, based only on its words."""
        words = [
            *self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        return _splitmix64(
            _hash_shingles(word_hashes[self._codes], self._width)[self.members]
        )

    def overlaps(self, left: slice, right: slice) -> np.ndarray:
        """Return the exact pairwise intersection sizes between the sets in `left` and `right`.

        The entry for a set paired with itself is undefined, because shingles unique to one set are skipped.
        """
        is_shared = np.bincount(self.members) > 1
        shared_mask = is_shared[self.members]
        set_ids = self.owners[shared_mask]
        block, column = np.divmod(
            (np.cumsum(is_shared) - 1)[self.members[shared_mask]], _SHINGLES_PER_PRODUCT
        )
        counts = np.zeros((len(self.sizes[left]), len(self.sizes[right])), np.int64)
        for indices in np.split(
            np.argsort(block, kind="stable"), np.cumsum(np.bincount(block))[:-1]
        ):
            incidence = np.zeros((len(self.sizes), _SHINGLES_PER_PRODUCT), np.float32)
            incidence[set_ids[indices], column[indices]] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts


class Placements(NamedTuple):
    """One entry per set (`owner`) and `band` it may match in, with the maximum symmetric difference (`reach`)."""

    owner: np.ndarray
    band: np.ndarray
    reach: np.ndarray


class Subsets(NamedTuple):
    """Subset signatures, each with its placement index, segment and the number of differences it can prove."""

    placement: np.ndarray
    segment: np.ndarray
    n_steps: np.ndarray
    signature: np.ndarray


def primary_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band `b` for each set size, such that `2 ** (b - 1) < size <= 2 ** b`."""
    return np.searchsorted(_BAND_LIMITS, sizes)


@dataclass(frozen=True)
class UniversePartition:
    """A partitioning scheme in which two sets are compared in the primary band of the larger set.

    Each band hashes shingles into its own segments. The number of segments exceeds the maximum
    symmetric difference between two similar sets in that band.
    """

    threshold: Fraction

    def place(self, sizes: np.ndarray) -> Placements:
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        first_band = primary_band(sizes)
        n_bands = (primary_band(max_match_size) - first_band + 1) * (sizes > 0)
        set_ids = np.repeat(np.arange(len(sizes)), n_bands)
        bands = concat_ranges(first_band, n_bands)
        max_distances = self.max_distance(
            sizes[set_ids], np.minimum(max_match_size[set_ids], _BAND_LIMITS[bands])
        )
        return Placements(set_ids, bands, max_distances)

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two similar sets of the given sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def n_segments(self, band: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / self.threshold
        return _BAND_LIMITS[band] * ratio.numerator // ratio.denominator + 1


class Segments:
    """Shingle sets split into per-segment subsets by a `UniversePartition`.

    A signature is the sum of the hashes of a subset's shingles, band and segment. Equal subsets
    always have equal signatures, so collisions can cause false positives but never false negatives.
    Empty subsets get no signature, since each would be shared by a fixed fraction of the band's sets.
    A segment can therefore prove two differences if it has multiple shingles, but only one if it has one.
    """

    def __init__(self, sets: ShingleSets, partition: UniversePartition):
        self.placements = placements = partition.place(sets.sizes)
        n_segments = partition.n_segments(placements.band)
        sizes = sets.sizes[placements.owner]
        self._hashes = sets.hashes()[
            concat_ranges(lengths_to_offsets(sets.sizes)[placements.owner], sizes)
        ]
        segment_ids = (self._hashes >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 31
        self._subset_of_shingle = (
            np.repeat(lengths_to_offsets(n_segments)[:-1], sizes) + segment_ids
        )

        self._placement = np.repeat(np.arange(len(sizes)), n_segments)
        self._segment = concat_ranges(np.zeros_like(n_segments), n_segments)
        self._n_steps = np.minimum(
            np.bincount(self._subset_of_shingle, minlength=len(self._segment)), 2
        )
        self._sums = _splitmix64(
            ((placements.band[self._placement] + 1) << 48 | self._segment).view(
                np.uint64
            )
        )
        np.add.at(self._sums, self._subset_of_shingle, self._hashes)

    def whole(self) -> Subsets:
        subset_ids = np.flatnonzero(self._n_steps)
        return self._subsets(subset_ids, self._sums[subset_ids])

    def one_deleted(self) -> Subsets:
        """Return the 1-deletion neighborhood of each multi-shingle subset, removing each shingle in turn."""
        is_deletable = self._n_steps[self._subset_of_shingle] > 1
        subset_ids = self._subset_of_shingle[is_deletable]
        return self._subsets(
            subset_ids, self._sums[subset_ids] - self._hashes[is_deletable]
        )

    def spare(self) -> np.ndarray:
        """Return each placement's slack: the differences its segments can prove beyond the required `reach + 1`."""
        return np.bincount(self._placement, self._n_steps).astype(np.int64) - (
            self.placements.reach + 1
        )

    def _subsets(self, indices: np.ndarray, signatures: np.ndarray) -> Subsets:
        return Subsets(
            self._placement[indices],
            self._segment[indices],
            self._n_steps[indices],
            signatures.view(np.int64),
        )


def _canonical_shingle_starts(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Map identical shingles to one canonical start offset. Only those sharing a 32-bit hash are compared in full."""
    packed = np.sort(
        _hash_shingles(codes.astype(np.uint64), width).view(np.int64)[starts]
        & ~_LOW_32_BITS_MASK
        | starts
    )
    same_hash = np.diff(packed >> 32, prepend=1 << 32, append=1 << 33) == 0
    colliding_starts = packed[same_hash[:-1] | same_hash[1:]] & _LOW_32_BITS_MASK
    shingles = np.ascontiguousarray(
        sliding_window_view(codes, width)[colliding_starts], np.int32
    )
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingles), [None, pa.py_buffer(shingles)]
    )
    shingle_ids = shingle_bytes.dictionary_encode().indices.to_numpy()
    start_by_id = np.empty_like(colliding_starts)
    canonical_starts = np.arange(len(codes))
    start_by_id[shingle_ids] = colliding_starts
    canonical_starts[colliding_starts] = start_by_id[shingle_ids]
    return canonical_starts[starts]


def _hash_shingles(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of `width` values."""
    hashes = np.zeros(len(values) - width + 1, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
