"""Read and write the Zstandard seekable format.

A file consists of independent frames followed by a seek table of their sizes and checksums. The
table is stored in a skippable frame, so any zstandard tool can read the file as a regular stream.
The last frame before the table is also skippable and holds an application-defined index.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from reelrank.llm.texts import lengths_to_offsets

# Magic numbers, flags and struct layouts of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class SeekableWriter:
    """Writes frames to ``stream``. The file is valid only after ``finish`` is called."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and append it as one frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, index: bytes) -> None:
        """Finalise the file by writing ``index`` and the seek table."""
        compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(index)
        self._append(_pack_skippable_frame(_INDEX_MAGIC, compressed_index), b"")
        n_frames = len(self._entries) // _ENTRY_BYTES
        footer = struct.pack(_FOOTER, n_frames, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _append(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Provides random access to frames. Raises ``OSError`` if ``file`` is truncated or corrupt.

    ``sizes`` holds each frame's decompressed size, and ``index`` holds the bytes passed to
    ``SeekableWriter.finish``.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, sizes, self._checksums = self._seek_table().T
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.sizes = sizes[:-1].astype(np.int64)
        (index_frame,) = self._fetch([len(self.sizes)])
        self.index = self._decompress(len(self.sizes), index_frame[_HEADER_BYTES:])

    def frame(self, frame_number: int) -> bytes:
        """Return the decompressed content of one frame."""
        return next(self.frames([frame_number]))

    def frames(self, frame_numbers: Sequence[int]) -> Iterator[bytes]:
        """Yield the decompressed content of each requested frame, without reading any others."""
        for number, compressed in zip(frame_numbers, self._fetch(frame_numbers)):
            content = self._decompress(number, compressed)
            if (len(content), _checksum(content)) != (
                self.sizes[number],
                self._checksums[number],
            ):
                raise OSError(f"Frame {number} is damaged: it fails its checksum")
            yield content

    def _seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER_BYTES
        if end >= 0:
            n_frames, *flags_and_magic = struct.unpack(
                _FOOTER, self._file.read_at(_FOOTER_BYTES, end)
            )
            length = n_frames * _ENTRY_BYTES
            if flags_and_magic == [_HAS_CHECKSUMS, _FOOTER_MAGIC] and 0 < length <= end:
                return np.frombuffer(
                    self._file.read_at(length, end - length), "<u4"
                ).reshape(-1, 3)
        raise OSError("The file is damaged: it does not end in a seek table")

    def _fetch(self, frame_numbers: Sequence[int]) -> Iterator[bytes]:
        """Yield raw frames, coalescing consecutive reads to reduce object store requests."""
        for run in np.split(
            np.asarray(frame_numbers), np.flatnonzero(np.diff(frame_numbers) != 1) + 1
        ):
            offsets = self._offsets[run[0] : run[-1] + 2]
            buffer = self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
            yield from (
                buffer[start:end] for start, end in pairwise(offsets - offsets[0])
            )

    def _decompress(self, frame_number: int, compressed: bytes) -> bytes:
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise OSError(f"Frame {frame_number} is damaged: {error}") from error


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
