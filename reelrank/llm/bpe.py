"""Byte-level BPE encoding and decoding from a file of ranks.

A segment tree over the byte positions of a piece tracks the leftmost pair of lowest rank. A merge
updates three leaves, so a piece of n bytes takes O(n log n) steps even if it is a megabyte without
a space. Encoding and decoding both work row by row and need no shuffle.
"""

from base64 import b64decode
from collections.abc import Iterator, Mapping
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.texts import (
    as_objects,
    to_struct_array,
    map_texts,
    lengths_to_offsets,
    text_slices,
    with_struct_fields,
)
from reelrank.llm.vocabulary import (
    SPLIT_PATTERN,
    TOKEN_ID,
    ArrowWordCache,
    encode_by_words,
    read_vocabulary,
)

_NO_RANK = 1 << 24
_ENCODED_TYPE = pa.struct({"token_ids": pa.binary(), "n_tokens": pa.int64()})
_ROUND_TRIP_TYPE = pa.struct([*_ENCODED_TYPE, pa.field("decoded", pa.binary())])


class BytePairCodec:
    """Encodes and decodes columns using the ranks in a file of ``<base64 token> <rank>`` lines.

    A token's rank is its id. Special tokens are treated as ordinary text. Every input row produces
    one output row with all of its columns, so duplicates are preserved and empty input produces
    empty output. New columns overwrite existing columns of the same name.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = filter(None, map(bytes.split, read_vocabulary(ranks_path).splitlines()))
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{ranks_path} is not byte-level: some bytes have no token"
            )
        if max(ranks.values()) >= _NO_RANK:
            raise ValueError(f"{ranks_path} has ranks of {_NO_RANK} or more")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        # Workers reuse a broadcast value across tasks, so the word cache inside it persists too.
        self._shared = spark.sparkContext.broadcast((ranks, tokens, {}))

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Add packed ``token_ids`` and ``n_tokens`` for the full ``text``, treating null as empty.

        Among pairs of equal rank, the leftmost merges first. With ``round_trip``, the ids are also
        decoded into the binary column ``decoded`` in the same pass.
        """
        broadcast_vocab = self._shared
        result_type = _ROUND_TRIP_TYPE if round_trip else _ENCODED_TYPE

        def encode_slice(texts: pa.Array) -> pa.Array:
            ranks, tokens, worker_state = broadcast_vocab.value
            cache = worker_state.setdefault("words", ArrowWordCache())
            ids = encode_by_words(
                texts, lambda words: _encode_words(words, ranks), cache
            )
            n_tokens = pc.binary_length(ids).to_numpy() // TOKEN_ID.itemsize
            decoded = [_decode(ids, tokens)] if round_trip else []
            return to_struct_array(result_type, ids, n_tokens, *decoded)

        return with_struct_fields(docs, map_texts(encode_slice, result_type))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode packed ``token_ids`` into the binary column ``decoded``, treating null as empty.

        The result is valid UTF-8 unless the ids were split mid-character. It is null if any id is
        out of vocabulary.
        """
        broadcast_vocab = self._shared

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            _, tokens, _ = broadcast_vocab.value
            for ids in batches:
                for row_slice in text_slices(ids):
                    yield _decode(ids[row_slice], tokens)

        return df.withColumn("decoded", decode_ids(F.coalesce("token_ids", F.lit(b""))))


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a non-empty piece and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Current tokens form a doubly linked list by start offset. Leaf ``size + pos`` holds
    # ``rank * size + pos`` for the pair at ``pos``; internal nodes hold their children's minimum.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    leaves = [
        ranks.get(piece[pos : pos + 2], _NO_RANK) * size + pos
        for pos in range(size - 1)
    ]
    no_pair = _NO_RANK * size
    tree = [no_pair] * size + leaves + [no_pair]
    for node in range(size - 1, 0, -1):
        key, sibling = tree[2 * node], tree[2 * node + 1]
        tree[node] = key if key < sibling else sibling

    while tree[1] < no_pair:
        left = tree[1] % size
        right = next_pos[left]
        next_pos[left], next_pos[right] = next_pos[right], size
        prev_pos[next_pos[left]] = left
        for pos in (right, left, prev_pos[left]) if left else (right, left):
            node = size + pos
            key = no_pair
            second = next_pos[pos]
            if second < size:
                key = ranks.get(piece[pos : next_pos[second]], _NO_RANK) * size + pos
            while node and tree[node] != key:
                tree[node] = key
                if (sibling := tree[node ^ 1]) < key:
                    key = sibling
                node >>= 1

    ids, pos = [], 0
    while pos < size:
        ids.append(ranks[piece[pos : next_pos[pos]]])
        pos = next_pos[pos]
    return ids


def _encode_words(words: list[str], ranks: Mapping[bytes, int]) -> Iterator[bytes]:
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    for word in words:
        ids = [
            token
            for piece in pretokenize(word)
            for token in merge_piece(piece.encode(), ranks)
        ]
        yield pack(f"<{len(ids)}I", *ids)


def _decode(packed_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = [np.frombuffer(value, TOKEN_ID) for value in as_objects(packed_ids)]
    flat_ids = np.concatenate(ids)
    token_bytes = tokens.take(pa.array(flat_ids, mask=flat_ids >= len(tokens)))
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets([*map(len, ids)]), token_bytes), b""
    )
