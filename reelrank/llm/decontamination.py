"""Find passages of benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased, so
matching ignores case, punctuation and line breaks. The automaton's patterns are the sliding word
windows (n-grams) of all items. It reads one symbol per word, which keeps it small, and each match
is verified against the actual words.

Texts are scanned within their partitions and never shuffled. One automaton holds at most about
``max_windows`` windows; a larger benchmark is sharded across several, with one scan per shard.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import as_objects, to_struct_array, map_texts
from reelrank.storage.scratch import materialize

# Maps UTF-8 to lowercased words and spaces while preserving byte offsets.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# Benchmark words map to symbols starting at 1, with collisions allowed. All other words map to 0.
_N_SYMBOLS = 63

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class WindowSettings:
    """``fields`` lists the benchmark's text columns, such as a question and an answer.

    A window is ``window_words`` consecutive words of a field, or all words of a shorter field.
    """

    fields: Sequence[str] = ("text",)
    window_words: int = 10
    max_windows: int = 250_000


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and matched ``item_ids`` per document.

    A word is a hit if it lies within a matched window. ``spans`` are the maximal runs of hits:
    ``first_word`` to ``end_word``, and ``start`` to ``end`` in code points of the original text,
    ends exclusive. ``item_ids`` lists, as sorted strings, every item containing a matched window.

    Texts are never truncated. Null texts in either table have no words. An item with a null id
    produces hits but is not listed. Rows with the same ``doc_id`` and text are deduplicated, as are
    repeated items. Other columns are ignored. An empty benchmark matches nothing.
    """
    scans = [
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), scan.alias("scan"))
        for scan in _build_scan_columns(benchmark, settings)
    ]
    merged_scans = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "text_hash", "scan.n_words")
        .agg(
            F.flatten(F.collect_set("scan.spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("scan.items"))).alias("items"),
        )
        .withColumns(
            {"spans": _merge_spans(F.col("spans")), "item_ids": F.sort_array("items")}
        )
    )
    n_hit = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return merged_scans.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Return, unchanged, the rows whose ``text`` is null or contains no benchmark window."""
    for shard_id, scan in enumerate(_build_scan_columns(benchmark, settings)):
        # Materialize between scans so that a worker holds only one automaton at a time.
        docs = (materialize(docs) if shard_id else docs).filter(
            F.size(scan["spans"]) == 0
        )
    return docs


def _build_scan_columns(
    benchmark: DataFrame, settings: WindowSettings
) -> Iterator[Column]:
    """Yield one expression per benchmark shard that scans ``text`` with the shard's automaton."""
    fields = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*settings.fields)).alias("text"),
    )
    windows_expr = map_texts(
        partial(_extract_windows, settings.window_words), pa.list_(pa.binary())
    )
    window_lists = fields.select("item_id", windows_expr.alias("windows"))
    windows = materialize(
        window_lists.select(F.explode("windows").alias("window"), "item_id").distinct()
    )
    n_shards = max(ceil(windows.count() / settings.max_windows), 1)
    for shard_id in range(n_shards):
        shard_windows = windows.filter(
            F.pmod(F.xxhash64("window", "item_id"), n_shards) == shard_id
        )
        shared = benchmark.sparkSession.sparkContext.broadcast(
            _build_index(shard_windows.toArrow())
        )
        yield map_texts(partial(_scan_texts, shared), _SCAN_RESULT_TYPE)


def _extract_windows(width: int, texts: pa.Array) -> pa.Array:
    def build_windows(words: list[bytes]) -> list[bytes]:
        n_windows = max(len(words) - width + 1, bool(words))
        return [b" ".join(words[start : start + width]) for start in range(n_windows)]

    normalised = (
        text.translate(_NORMALISATION_TABLE)
        for text in as_objects(texts.cast(pa.large_binary()))
    )
    return pa.array(
        [build_windows(text.split()) for text in normalised], pa.list_(pa.binary())
    )


def _build_index(windows: pa.Table) -> tuple[ahocorasick.Automaton | None, dict, dict]:
    """Build the automaton, the word-to-symbol map and the window-to-items map."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    symbols, items_by_window = {}, defaultdict(list)
    for window, item_id in zip(*map(as_objects, windows.columns)):
        items_by_window[window].append(item_id)
        words = window.split()
        pattern = (
            symbols.setdefault(word, len(symbols) % _N_SYMBOLS + 1) for word in words
        )
        automaton.add_word(bytes(pattern).decode())
    automaton.make_automaton()
    return automaton if items_by_window else None, symbols, dict(items_by_window)


def _scan_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    automaton, symbols, items_by_window = shared.value
    rows = []
    for text in as_objects(texts.cast(pa.large_binary())):
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        encoded = bytes(map(symbols.get, words, repeat(0))).decode()
        matches, is_hit = set(), np.zeros(len(words), bool)
        for last_word, length in automaton.iter(encoded) if automaton else ():
            match_slice = slice(last_word + 1 - length, last_word + 1)
            if (window := b" ".join(words[match_slice])) in items_by_window:
                matches.add(window)
                is_hit[match_slice] = True
        item_ids = {
            item_id for window in matches for item_id in items_by_window[window]
        } - {None}
        rows.append(
            (
                len(words),
                _find_hit_spans(normalised, is_hit) if matches else [],
                sorted(item_ids),
            )
        )
    return to_struct_array(_SCAN_RESULT_TYPE, *zip(*rows))


def _find_hit_spans(
    normalised: bytes, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return the runs of matched words with their code point offsets in the original text."""

    def find_runs(mask: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )

    data = np.frombuffer(normalised, np.uint8)
    leading_bytes = data[(data & 0xC0) != 0x80]
    starts, ends = find_runs(leading_bytes != ord(" "))
    first_words, end_words = find_runs(is_hit)
    return list(zip(first_words, end_words, starts[first_words], ends[end_words - 1]))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different automata."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end_word", "end"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        with_last_extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        can_merge = span["first_word"] <= last["end_word"]
        return F.when(can_merge, with_last_extended).otherwise(
            F.array_append(acc, span)
        )

    sorted_spans = F.sort_array(spans)
    gaps = F.zip_with(
        sorted_spans,
        F.slice(sorted_spans, 2, F.size(spans)),
        lambda span, next_span: next_span["first_word"] - span["end_word"],
    )
    merged = F.aggregate(sorted_spans, F.slice(spans, 1, 0), merge_or_append)
    return F.when(F.array_min(gaps) <= 0, merged).otherwise(sorted_spans)
