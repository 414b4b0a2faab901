"""Tests for byte-level BPE against tiktoken and a linear-search reference merge."""

from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reelrank.llm import vocabulary
from reelrank.llm.bpe import BytePairCodec, merge_piece
from reelrank.llm.texts import configure_arrow_batch_size
from reelrank.llm.vocabulary import SPLIT_PATTERN, ArrowWordCache, encode_by_words
from tests.llm.samples import generate_text


def marked_pieces(words):
    return [regex.sub(SPLIT_PATTERN, r"[\g<0>]", word).encode() for word in words]


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=7, max_size=60),
    st.lists(st.text("ab", min_size=2, max_size=6)),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    parts = [letter.encode() for letter in piece]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_piece(piece.encode(), ranks) == [ranks[part] for part in parts]


@settings(max_examples=500, deadline=None, database=None)
@example([" \n", "1"])
@given(
    st.lists(st.text("  \n\n\t\r'stlZ19.é漢\u00a0\u2003\u3000\x85\x1c@[`{"), min_size=1)
)
def test_word_splitting_preserves_piece_boundaries(texts):
    assert encode_by_words(
        pa.array(texts), marked_pieces, {}
    ).to_pylist() == marked_pieces(texts)


def test_word_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_CACHED_WORDS", 40)
    cache = {}
    for seed in range(3):
        texts = [generate_text(Random(seed), 200)]
        encoded = encode_by_words(pa.array(texts), marked_pieces, cache)
        assert encoded.to_pylist() == marked_pieces(texts)
        assert 0 < len(cache) <= 40


def test_ranks_must_cover_all_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not byte-level"):
        BytePairCodec(spark, str(tmp_path / "ranks"))


def test_long_lines_without_spaces_are_encoded_but_not_cached():
    cache = {}
    texts = [f"word\n{'漢字' * n}" for n in (20, 20, 5000)]
    encoded = encode_by_words(pa.array(texts), partial(map, str.encode), cache)
    assert encoded.to_pylist() == [text.encode() for text in texts]
    assert set(cache) == {"word", "\n"}


@pytest.mark.parametrize("limit", [40, 10_000])
def test_arrow_word_cache_preserves_ids_with_bounded_memory(monkeypatch, limit):
    monkeypatch.setattr(vocabulary, "MAX_CACHED_WORDS", limit)
    cache = ArrowWordCache()
    for texts in (
        [""],
        *(
            [generate_text(Random(seed), 200), "", "漢字" * 5000]
            for seed in (0, 1, 1, 2)
        ),
    ):
        encoded = encode_by_words(pa.array(texts), marked_pieces, cache)
        assert encoded.to_pylist() == marked_pieces(texts)
    assert 0 < len(cache.words.unique()) == len(cache.words) <= limit
    assert cache.words.nbytes + cache.ids.nbytes < 40 * len(cache.words)


@pytest.mark.parametrize(
    ("own", "expected"), [(None, "2000000"), ("9000000", "9000000")]
)
def test_arrow_batch_size_is_reduced_unless_set_explicitly(spark, own, expected):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    if own:
        session.conf.set(config_key, own)
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == expected
