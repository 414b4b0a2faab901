"""Prefilter vector pairs by their int8 codes without dropping any that meet a cosine threshold.

A vector's ``slack`` is its quantisation error: the distance between the normalised vector and its
normalised code. By the triangle inequality, the distance between two normalised vectors is at least
the distance between their normalised codes minus both slacks.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.components import union_components
from reelrank.llm.texts import as_objects, to_struct_array, lengths_to_offsets

QUANTISED_TYPE = pa.struct({"code": pa.binary(), "slack": pa.float64()})

ROWS_PER_PRODUCT = 512

_CODE_RANGE = 127

# Up to this many dimensions, the dot product of two codes is exact in single precision.
_MAX_SINGLE_PRECISION_LENGTH = 2**24 // _CODE_RANGE**2

# Upper bound on the rounding error from scaling an exact dot product of codes to a cosine.
_ROUNDING = 1e-6


def quantise(vectors: pa.ListArray) -> pa.StructArray:
    """Return each vector's ``code`` and ``slack``. Vectors must be finite and non-zero; lengths may vary."""
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    def compute_norms(flat_values: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(flat_values**2, starts))

    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    codes = np.rint(values * _CODE_RANGE)
    errors = values / np.repeat(compute_norms(values), lengths) - codes / np.repeat(
        compute_norms(codes), lengths
    )
    packed_codes = [
        code.tobytes() for code in np.split(codes.astype(np.int8), starts[1:])
    ]
    return to_struct_array(QUANTISED_TYPE, packed_codes, compute_norms(errors))


def prefilter_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows of a tile that could meet the threshold with a row of the other block."""
    is_candidate = np.zeros(len(tile), bool)
    for left, right, _ in _iter_candidate_pairs(tile, threshold):
        is_candidate[left] = is_candidate[right] = True
    return tile.filter(is_candidate)


def find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs in double precision and aggregate the matches per vector.

    Returns each matched ``vec_id`` with ``n_links`` (the sum of ``n_copies`` over its matches) and
    ``root_id`` (the root of its connected component within the tile).
    """
    vectors = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    ids = tile["vec_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_candidate in _iter_candidate_pairs(tile, threshold):
        is_match = is_candidate & (
            _cosine_similarities(vectors[left], vectors[right]) >= threshold
        )
        n_links[left] += is_match @ n_copies[right]
        n_links[right] += n_copies[left] @ is_match
        left_idx, right_idx = np.nonzero(is_match & (roots[left, None] != roots[right]))
        union_components(roots, left[left_idx], right[right_idx])
    return pa.table({"vec_id": ids, "root_id": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices from both blocks, with a mask of the candidate pairs."""
    codes = np.frombuffer(b"".join(as_objects(tile["code"])), np.int8).reshape(
        len(tile), -1
    )
    exact_dtype = (
        np.float32 if codes.shape[1] <= _MAX_SINGLE_PRECISION_LENGTH else np.float64
    )
    inv_norms = (np.einsum("ij,ij->i", codes, codes, dtype=np.int64) ** -0.5).astype(
        exact_dtype
    )
    radii = tile["slack"].to_numpy() + sqrt(2 - 2 * threshold) / 2

    def min_cosine(distance: np.ndarray) -> np.ndarray:
        return 1 - distance**2 / 2 - _ROUNDING

    for left, right in _iter_row_group_pairs(tile):
        cosines = codes[left].astype(exact_dtype) @ codes[right].astype(exact_dtype).T
        cosines *= inv_norms[right]
        if left is right:
            cosines[np.tri(len(left), dtype=bool)] = -np.inf
        max_cosines = cosines.max(axis=1) * inv_norms[left]
        may_match = max_cosines >= min_cosine(radii[left] + radii[right].max())
        left, cosines = (
            left[may_match],
            cosines[may_match] * inv_norms[left[may_match], None],
        )
        is_candidate = cosines >= min_cosine(radii[left, None] + radii[right])
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        if row_mask.any():
            yield left[row_mask], right[column_mask], is_candidate[
                np.ix_(row_mask, column_mask)
            ]


def _iter_row_group_pairs(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    def split_block(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(tile["block"].to_numpy() == block)
        return [
            rows[start : start + ROWS_PER_PRODUCT]
            for start in range(0, len(rows), ROWS_PER_PRODUCT)
        ]

    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    if low_block == high_block:
        return combinations_with_replacement(split_block(low_block), 2)
    return product(split_block(low_block), split_block(high_block))


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    def rescale(vectors: np.ndarray) -> np.ndarray:
        # Scaling by a power of two is exact and avoids overflow or underflow when squaring.
        exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        return np.ldexp(vectors.astype(np.float64), -exponents)

    left, right = rescale(left), rescale(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
