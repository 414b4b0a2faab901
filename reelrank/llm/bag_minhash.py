"""Compute bags of word shingles and their BagMinHash signatures, one batch of texts at a time.

Two signatures agree in a slot with a probability equal to the bags' weighted Jaccard similarity
(Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", KDD 2018). Each level of each
element has a Poisson process whose points are assigned to random slots. A bag includes the levels
up to an element's weight, and a slot keeps its earliest point. Weights are counts, so discretising
them into the levels 1, 2, 3, ... is lossless.
"""

from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.texts import as_objects, lengths_to_offsets

# The increment and the multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# The low bits of a random draw select the slot; the rest give the waiting time to the next point.
_SLOT_BITS = 24

# When few processes remain, each draws several points per step, up to about this many in total.
_POINTS_PER_STEP = 8192


class Bags(NamedTuple):
    """The distinct ``elements`` and ``weights`` of several bags, sorted by bag index (``owners``)."""

    n_bags: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.owners, self.weights, self.n_bags).astype(np.int64)

    def tokens(self) -> pa.ListArray:
        """Expand each bag to a set with one token per occurrence, preserving intersection sizes."""
        occurrence_ids = np.repeat(
            self.elements, self.weights
        ) + _positions_within_runs(self.weights).astype(np.uint64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.sizes()), occurrence_ids.view(np.int64)
        )


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count each text's shingles of ``width`` lowercased, whitespace-separated words.

    A text with fewer words has one shingle, and a text without words has none.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects(encoded.dictionary)), np.uint64
    )
    bag_ids = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    n_words = np.bincount(bag_ids, minlength=len(texts))

    # Zero-pad each text so that shingles do not cross into the next one.
    padded = np.zeros(len(bag_ids) + len(texts) * width, np.uint64)
    padded[np.arange(len(bag_ids)) + bag_ids * width] = hashes[
        encoded.indices.to_numpy()[is_word]
    ]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = np.repeat(
        lengths_to_offsets(n_words + width)[:-1], n_shingles
    ) + _positions_within_runs(n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingles = _mix64(shingles + padded[starts + offset])

    for text_shingles in np.split(shingles, lengths_to_offsets(n_shingles)[1:-1]):
        text_shingles.sort()
    bag_ids = np.repeat(np.arange(len(texts)), n_shingles)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1])
    run_starts = np.flatnonzero(is_first)
    return Bags(
        len(texts),
        bag_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def compute_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Return one row per bag with a 32-bit identifier of each slot's earliest point.

    Processes run only up to a time horizon by which a bag has most likely filled all slots. The few
    bags that have not are rerun with the horizon doubled, so the result does not depend on it.
    """
    empty = np.iinfo(np.uint64).max
    slot_minima = np.full((bags.n_bags, n_slots), empty, np.uint64)
    horizons = n_slots * (log(n_slots) + 3) / np.maximum(bags.sizes(), 1)
    while len(bags.owners):
        _run_poisson_processes(
            *_sample_first_points(bags, horizons), horizons, slot_minima
        )
        unfilled = (slot_minima == empty).any(axis=1)[bags.owners]
        bags = Bags(bags.n_bags, *(column[unfilled] for column in bags[1:]))
        horizons *= 2
    return slot_minima.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each with its band number."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * _SPLITMIX_INCREMENT
    for offset in range(bands.shape[2]):
        keys = _mix64(keys + bands[:, :, offset])
    return keys.view(np.int64)


def _sample_first_points(bags: Bags, horizons: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the bag index, RNG state and first point of each bag level with a point by the horizon.

    An element starts with a joint process for each of the level ranges (0, 1], (1, 2], (2, 4], ...
    When a range is split, one half inherits its first point and the other samples a later one.
    Ranges above the weight or beyond the horizon are pruned entirely.
    """
    n_ranges = np.frexp(bags.weights - 1)[1] + 1
    entries = np.repeat(np.arange(len(n_ranges)), n_ranges)
    exponents = _positions_within_runs(n_ranges)
    lower_bounds = (1 << exponents) >> 1
    widths = np.maximum(lower_bounds, 1)
    states = _mix64(
        bags.elements[entries] + exponents.astype(np.uint64) * _SPLITMIX_INCREMENT
    )
    points = _exponential_wait_times(states) / widths
    levels = []
    while len(entries):
        bag_ids = bags.owners[entries]
        is_relevant = (lower_bounds < bags.weights[entries]) & (
            points <= horizons[bag_ids]
        )
        leaves = np.flatnonzero(is_relevant & (widths == 1))
        levels.append((bag_ids[leaves], states[leaves], points[leaves]))
        parents = np.repeat(np.flatnonzero(is_relevant & (widths > 1)), 2)
        halves = np.arange(len(parents), dtype=np.uint64) & 1
        needs_new_point = (states[parents] & 1) != halves
        entries = entries[parents]
        widths = widths[parents] >> 1
        lower_bounds = lower_bounds[parents] + widths * (halves == 1)
        states = _mix64(states[parents] + (halves + 1) * _SPLITMIX_INCREMENT)
        points = (
            points[parents] + needs_new_point * _exponential_wait_times(states) / widths
        )
    return tuple(map(np.concatenate, zip(*levels)))


def _run_poisson_processes(
    bag_ids: np.ndarray,
    states: np.ndarray,
    points: np.ndarray,
    horizons: np.ndarray,
    slot_minima: np.ndarray,
) -> None:
    """Run single levels to the horizon, storing each slot's earliest time and id in ``slot_minima``."""
    n_slots = slot_minima.shape[1]
    while len(bag_ids):
        draw_offsets = np.arange(
            1, max(_POINTS_PER_STEP // len(bag_ids), 1) + 1, dtype=np.uint64
        )
        counters = states + draw_offsets[:, None] * _SPLITMIX_INCREMENT
        draws = _mix64(counters)
        times = np.vstack([points, _exponential_wait_times(draws)])
        times = times.cumsum(axis=0)
        slots = ((draws & (2**_SLOT_BITS - 1)) * n_slots >> _SLOT_BITS).view(np.int64)
        packed_points = (
            times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64) << 32
            | draws >> 32
        )
        within_horizon = times <= horizons[bag_ids]
        accepted = within_horizon[:-1]
        np.minimum.at(
            slot_minima.reshape(-1),
            (bag_ids * n_slots + slots)[accepted],
            packed_points[accepted],
        )
        active = np.flatnonzero(within_horizon[-1])
        bag_ids = bag_ids[active]
        states = counters[-1, active]
        points = times[-1, active]


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert random draws to exponential waiting times with mean 1."""
    return -np.log(
        ((draws >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0 ** (_SLOT_BITS - 64)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based positions within consecutive runs of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
