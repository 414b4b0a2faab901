"""Utilities shared by both tokenizers: vocabulary files, packed token ids and word caching."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.texts import as_objects, lengths_to_offsets

# Token id columns are binary: ``np.frombuffer(token_ids, TOKEN_ID)`` unpacks one value.
TOKEN_ID = np.dtype("<u4")

WordEncoder = Callable[[list[str]], Iterable[bytes]]

MAX_VOCABULARY_BYTES = 64 << 20
MAX_CACHED_WORDS = 600_000

# In languages written without spaces, a word is a whole line, which is large and rarely repeats.
MAX_CACHED_LENGTH = 32

# Pre-tokenization pattern: byte-level BPE encodes each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def read_vocabulary(path: str) -> bytes:
    """Read a local vocabulary file, checking that it is small enough to broadcast.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable, if it is set.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{file} has over {MAX_VOCABULARY_BYTES} bytes, too many for a vocabulary"
        )
    return file.read_bytes()


class ArrowWordCache:
    """A cache of encoded words backed by two Arrow arrays, for workers to reuse across tasks.

    It uses a fraction of the memory of a dict, which needs two Python objects per word.
    """

    def __init__(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.binary())

    def encode(self, unique_words: pa.Array, encode_words: WordEncoder) -> pa.Array:
        """Return the packed token ids of ``unique_words``, caching the short words."""
        # With this argument order, Arrow builds its hash table on the small batch, not the cache.
        batch_indices = pc.fill_null(
            pc.index_in(self.words, unique_words), -1
        ).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = unique_words.filter(cache_indices < 0)
        new_ids = pa.array(list(encode_words(as_objects(misses))), pa.binary())
        cache_indices[cache_indices < 0] = len(self.ids) + np.arange(len(new_ids))
        encoded = pa.concat_arrays([self.ids, new_ids]).take(cache_indices)
        is_cacheable = pc.less_equal(pc.utf8_length(misses), MAX_CACHED_LENGTH)
        self.words = pa.concat_arrays([self.words, misses.filter(is_cacheable)])
        self.ids = pa.concat_arrays([self.ids, new_ids.filter(is_cacheable)])
        if len(self.words) > MAX_CACHED_WORDS:
            oldest = slice(MAX_CACHED_WORDS * 3 // 4)
            self.words, self.ids = self.words[oldest], self.ids[oldest]
        return encoded


def encode_by_words(
    texts: pa.Array, encode_words: WordEncoder, cache: dict[str, bytes] | ArrowWordCache
) -> pa.Array:
    """Encode each text as packed token ids, passing only cache misses to ``encode_words``.

    Texts are split only where ``SPLIT_PATTERN`` always splits, so the result is the same as
    encoding each text whole.
    """
    data = np.frombuffer(b"".join(as_objects(texts.cast(pa.large_binary()))), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    word_offsets = _find_safe_split_offsets(data, text_offsets)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    if isinstance(cache, dict):
        ids = _encode_with_dict_cache(as_objects(words.dictionary), encode_words, cache)
    else:
        ids = cache.encode(words.dictionary, encode_words)
    list_offsets = np.searchsorted(word_offsets, text_offsets)
    return pc.binary_join(
        pa.ListArray.from_arrays(list_offsets, ids.take(words.indices)), b""
    )


def _encode_with_dict_cache(
    unique_words: list[str], encode_words: WordEncoder, cache: dict[str, bytes]
) -> pa.Array:
    misses = [word for word in unique_words if word not in cache]
    cache.update(zip(misses, encode_words(misses), strict=True))
    encoded = pa.array([cache[word] for word in unique_words], pa.binary())
    for word in misses:
        if len(word) > MAX_CACHED_LENGTH:
            del cache[word]
    if len(cache) > MAX_CACHED_WORDS:
        # Frequent words are cached early, so evict the newest entries first.
        for _ in range(len(cache) - MAX_CACHED_WORDS * 3 // 4):
            cache.popitem()
    return encoded


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and guaranteed pre-token boundaries.

    A pre-token always ends after ASCII letters followed by other ASCII, before the last space or
    newline preceding a visible character, and after such a newline.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = data > ord(" ")
    for lead_byte in _WIDE_SPACE_LEADS:
        is_visible &= data != lead_byte
    # A text's first character must not cause a split in the previous text's trailing whitespace.
    is_visible[text_offsets[text_offsets < len(data)]] = False
    is_last_space = (data[:-1] == ord(" ")) & is_visible[1:]
    is_last_newline = (data[:-1] == ord("\n")) & is_visible[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_last_newline | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[:-2] |= is_last_space | is_last_newline
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
