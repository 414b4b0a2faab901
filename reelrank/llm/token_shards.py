"""Store a tokenized corpus in compressed shards with random access to individual documents.

A shard is a seekable zstandard file with one frame of little-endian token ids per document. Its
index holds one byte for the id width (2 or 4), followed by each frame's 8-byte ``doc_id``. The
``manifest`` table lists the shards in order. Each task attempt writes to unique file names, and
shards become visible only when the manifest is committed, so failed or retried tasks cannot
corrupt the output.
"""

import json
from array import array
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.seekable import SeekableReader, SeekableWriter
from reelrank.llm.texts import (
    as_objects,
    lengths_to_offsets,
    text_slices,
    sanitise_text,
)
from reelrank.llm.vocabulary import TOKEN_ID, encode_by_words, read_vocabulary
from reelrank.storage import files
from reelrank.storage.outputs import OutputFolder, to_metadata_changes

TOKENS_PER_BATCH = 1 << 20
WORDS_PER_CALL = 1024

# Spark samples sort keys to compute range partition bounds, so use a prefix, not the full text.
_SORT_KEY_CHARACTERS = 16

_MANIFEST_SCHEMA = "shard string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, token_ids binary, shard string"
)


@dataclass(frozen=True)
class ShardSettings:
    """Settings for writing token shards.

    ``end_id`` is appended to every document. A shard is closed on reaching ``tokens_per_shard``.
    """

    end_id: int = 2
    tokens_per_shard: int = 1 << 27
    compression_level: int = 3


def write_token_shards(
    docs: DataFrame,
    output: OutputFolder,
    tokenizer_path: str,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Tokenize each full ``text`` with a ``tokenizers`` file and write shards in ``doc_id`` order.

    Returns the manifest. A null or empty text is stored as ``end_id`` alone, and special token
    strings are encoded as ordinary text. Rows with a duplicate ``doc_id`` are all stored, ordered
    by text prefix and then text hash. Rows with a null ``doc_id`` cannot be looked up and are
    dropped. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    # Workers cache broadcast values across tasks, so the encoder stored in this dict is reused.
    shared = spark.sparkContext.broadcast(
        {"definition": read_vocabulary(tokenizer_path).decode()}
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    ).dropna()
    write_partition = partial(
        _write_shards, shared, _resolve_shard_uri(output), settings
    )
    shards = _sort_by_doc_id(texts).mapInArrow(write_partition, _MANIFEST_SCHEMA)
    # An unpartitioned window is acceptable here because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    metadata = to_metadata_changes(tokenizer=tokenizer_path, end_id=settings.end_id)
    return output.publish(
        "manifest", shards.withColumn("start", start_offset), **metadata
    )


def read_token_shards(
    output: OutputFolder, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all stored documents, or decompress only those in ``doc_ids``, ignoring missing ids.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, the packed
    ``token_ids`` and ``shard``. A frame checksum mismatch fails the job.
    """
    shards = output.read("manifest")
    requested_ids = None
    if doc_ids is not None:
        requested_ids = np.unique(np.fromiter(doc_ids, np.int64))
    n_tasks = min(
        shards.count(), int(output.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    read_partition = partial(_read, _resolve_shard_uri(output), requested_ids)
    return shards.repartition(max(n_tasks, 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``. Distinct texts of a hot key may span partitions."""
    tie_breakers = {
        "opening": F.substring("text", 1, _SORT_KEY_CHARACTERS),
        "text_hash": F.xxhash64("text"),
    }
    sort_keys = ["doc_id", *tie_breakers]
    partitioned = texts.withColumns(tie_breakers).repartitionByRange(*sort_keys)
    return partitioned.sortWithinPartitions(sort_keys).drop(*tie_breakers)


def _resolve_shard_uri(output: OutputFolder) -> str:
    """Return the fully qualified shard directory URI. Tasks would treat a bare path as local."""
    file_system, shard_dir = files.resolve_hadoop_path(
        output.spark, f"{output.root}/shards"
    )
    return (
        file_system.makeQualified(shard_dir)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_shards(
    shared: Broadcast,
    uri: str,
    settings: ShardSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if "encoder" not in shared.value:
        shared.value["encoder"] = _build_encoder(shared.value["definition"])
    encode, max_token_id = shared.value["encoder"]
    id_width = 2 if max(max_token_id, settings.end_id) < 1 << 16 else 4
    end_id_bytes = settings.end_id.to_bytes(id_width, "little")
    documents = chain.from_iterable(
        zip(
            batch["doc_id"][row_slice].to_pylist(),
            as_objects(encode(batch["text"][row_slice])),
        )
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    file_system, shard_dir = FileSystem.from_uri(uri)
    for shard_number, first_doc in enumerate(documents):
        name = f"{TaskContext.get().partitionId():07d}-{shard_number:07d}-{uuid4().hex[:12]}.zst"
        doc_ids, n_tokens = array("q"), 0
        file_system.create_dir(shard_dir)
        with file_system.open_output_stream(
            f"{shard_dir}/{name}", None, 1 << 20
        ) as stream:
            writer = SeekableWriter(stream, settings.compression_level)
            for doc_id, packed in chain([first_doc], documents):
                token_ids = np.frombuffer(packed, TOKEN_ID)
                writer.add(token_ids.astype(f"<u{id_width}").tobytes() + end_id_bytes)
                doc_ids.append(doc_id)
                n_tokens += len(token_ids) + 1
                if n_tokens >= settings.tokens_per_shard:
                    break
            writer.finish(bytes([id_width]) + np.array(doc_ids, "<i8").tobytes())
        entry = {"shard": name, "first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_docs": len(doc_ids), "n_tokens": n_tokens}]
        )


def _build_encoder(tokenizer_json: str) -> tuple[Callable[[pa.Array], pa.Array], int]:
    """Return a function that encodes texts as packed token ids, and the maximum token id."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in as_objects(texts)
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID).tobytes() for enc in encodings], pa.binary()
        )

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for offset in range(0, len(words), WORDS_PER_CALL):
            chunk = words[offset : offset + WORDS_PER_CALL]
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, TOKEN_ID).tobytes()
            bounds = (
                np.searchsorted(encoding.word_ids, range(len(chunk) + 1))
                * TOKEN_ID.itemsize
            )
            yield from (packed[start:end] for start, end in pairwise(bounds.tolist()))

    encode_wordwise = partial(encode_by_words, encode_words=encode_words, cache={})
    encode = (
        encode_wordwise
        if _supports_wordwise_encoding(json.loads(tokenizer_json))
        else encode_texts
    )
    return encode, max(tokenizer.get_vocab().values())


def _supports_wordwise_encoding(tokenizer_config: dict) -> bool:
    """Return whether a tokenizer is deterministic and preprocesses only by byte-level splitting."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer_config["normalizer"]
        and not tokenizer_config["model"].get("dropout")
        and all(token["special"] for token in tokenizer_config["added_tokens"])
    )


def _read(
    uri: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, shard_dir = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        first_id = entry["first_doc_id"]
        last_id = entry["last_doc_id"]
        if wanted is None or wanted.searchsorted(first_id) < wanted.searchsorted(
            last_id, "right"
        ):
            with file_system.open_input_file(f"{shard_dir}/{entry['shard']}") as file:
                yield from _read_shard(SeekableReader(file), entry, wanted)


def _read_shard(
    reader: SeekableReader, entry: dict, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    id_width = reader.index[0]
    doc_ids = np.frombuffer(reader.index[1:], "<i8")
    n_tokens = reader.sizes // id_width
    start_offsets = entry["start"] + lengths_to_offsets(n_tokens)
    selected_frames = (
        np.arange(len(doc_ids))
        if wanted is None
        else np.flatnonzero(np.isin(doc_ids, wanted))
    )
    batch_numbers = np.cumsum(n_tokens[selected_frames]) // TOKENS_PER_BATCH
    for frames in np.split(selected_frames, np.flatnonzero(np.diff(batch_numbers)) + 1):
        id_arrays = (
            np.frombuffer(content, f"<u{id_width}") for content in reader.frames(frames)
        )
        columns = {
            "doc_id": doc_ids[frames],
            "start": start_offsets[frames],
            "n_tokens": n_tokens[frames],
            "token_ids": pa.array(
                [ids.astype(TOKEN_ID).tobytes() for ids in id_arrays], pa.binary()
            ),
            "shard": pa.repeat(entry["shard"], len(frames)),
        }
        yield pa.record_batch(columns)
