"""Tests for quantised tile search against brute-force cosine similarity in double precision."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.embedding_duplicates import (
    TileSettings,
    find_embedding_duplicate_groups,
)
from reelrank.llm.int8_tiles import find_tile_edges, quantise, prefilter_tile
from tests.helpers import assert_rows_equal, create_df


def clustered(n_clusters, cluster_size, n_dims):
    """Generate clustered vectors with within-cluster cosine similarities close to 0.98."""
    rng = np.random.default_rng(n_dims)
    centres = np.repeat(rng.standard_t(3, (n_clusters, n_dims)), cluster_size, axis=0)
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = centres + rng.normal(0, (0.021 / n_dims) ** 0.5, centres.shape)
    return (vectors * rng.lognormal(0, 3, (len(vectors), 1))).astype(np.float32)


def compute_expected_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def build_tile(vectors):
    embeddings = pa.array(list(vectors))
    zeros = np.zeros(len(vectors), np.int64)
    codes, error_bounds = quantise(embeddings).flatten()
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": embeddings,
        "n_copies": zeros + 1,
    }
    block_columns = dict.fromkeys(("block", "low_block", "high_block"), zeros)
    return pa.table(columns | block_columns | {"code": codes, "slack": error_bounds})


@pytest.mark.parametrize("length", [2, 64, 1100])
def test_prefilter_preserves_all_edges(length):
    vectors = clustered(30, 25, length)
    edges = find_tile_edges(prefilter_tile(build_tile(vectors), 0.98), 0.98)
    degrees = compute_expected_adjacency(vectors).sum(axis=1).tolist()
    assert any(degrees)
    assert_rows_equal(
        edges.select(["vec_id", "n_links"]),
        [row for row in enumerate(degrees) if row[1]],
    )


def test_prefilter_discards_dissimilar_vectors():
    assert (
        len(
            prefilter_tile(
                build_tile(np.random.default_rng(1).normal(size=(900, 64))), 0.98
            )
        )
        == 0
    )


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    scale = 2.0**900
    rows = [
        (1, [scale, 0.0], "x"),
        (2, [4 / scale, 3 / scale], "x"),
        (3, [0.0, 1.0], "x"),
    ]
    embeddings = create_df(
        spark, rows, "vec_id int, embedding array<double>, label string"
    )
    result = find_embedding_duplicate_groups(embeddings, TileSettings(threshold=0.8))
    assert_rows_equal(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])
