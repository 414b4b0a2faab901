"""Tests for benchmark contamination detection, with a brute-force sliding-window reference."""

import re
from hashlib import sha256

import pytest

from reelrank.llm.decontamination import WindowSettings, find_benchmark_passages
from tests.helpers import create_df
from tests.llm.samples import TEXT_SCHEMA, words


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, benchmark_items):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        item_words = split(item_text)
        width = min(len(item_words), 10)
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        len(item_ids),
        sha256(",".join(item_ids).encode()).hexdigest(),
        bool(hit_positions),
    )


def test_span_offsets_refer_to_original_text(spark):
    item = ("q1", "Which is the größte city of all?", "Köln, naturally")
    benchmark = create_df(
        spark, [item], "item_id string, question string, answer string"
    )
    text = "\U0001f600 é: IS the -- größte\ncity of ALL!! Well... (köln naturally)"
    settings = WindowSettings(fields=("question", "answer"), window_words=4)
    docs = create_df(spark, [(1, text)], TEXT_SCHEMA)
    (result,) = find_benchmark_passages(docs, benchmark, settings).collect()
    passages = [text[span.start : span.end] for span in result.spans]
    assert passages == ["IS the -- größte\ncity of ALL", "köln naturally"]
    assert (result.n_hit, result.item_ids) == (8, ["q1"])
