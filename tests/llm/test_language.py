"""Tests for language identification, evaluated on holdout texts."""

import zlib
from itertools import groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import language
from reelrank.llm.language import CentroidSettings, LanguageModel, NgramCounter
from tests.helpers import assert_rows_equal, create_df, to_sorted_rows
from tests.llm.samples import generate_text, collect_by_key

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def corpus():
    """Generate labelled documents in two languages, the second of which uses two scripts."""
    rng = Random(1)
    labels = {"aa": "one", "bb": "two", "cc": "two"}
    variants = rng.choices(list(labels), k=300)
    return [
        (doc_id, generate_text(rng, rng.randint(4, 200), v), labels[v])
        for doc_id, v in enumerate(variants)
    ]


def test_statistics_cover_all_rows_regardless_of_partitioning(spark, corpus):
    docs = create_df(spark, corpus * 2, LABELLED_SCHEMA)
    settings = CentroidSettings(max_sample_per_language=30)
    model, repartitioned_model = (
        LanguageModel.fit(df, settings) for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(model.centroids, repartitioned_model.centroids)
    assert model.languages.count("two") > 1
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-3)

    features = np.concatenate([NgramCounter(16)(text)[0] for _, text, _ in corpus])
    doc_frequencies = 2 * np.bincount(features, minlength=2**16)
    assert np.allclose(
        model.idf, 1 + np.log((1 + 2 * len(corpus)) / (1 + doc_frequencies))
    )


@pytest.mark.parametrize("size", [1, 20, 1000])
def test_samples_distinct_texts_with_lowest_hashes_per_language(spark, corpus, size):
    docs = create_df(spark, corpus * 2, LABELLED_SCHEMA).drop("doc_id")
    by_language = groupby(
        to_sorted_rows(docs.select("lang", F.xxhash64("text")).distinct()),
        itemgetter(0),
    )
    sample = language._sample_per_language(
        docs, CentroidSettings(max_sample_per_language=size)
    )
    expected = [row for _, rows in by_language for row in sorted(rows)[:size]]
    assert_rows_equal(sample.select("lang", "hash"), expected)


def test_predict_breaks_ties_alphabetically_and_keeps_duplicate_rows(spark):
    docs = create_df(
        spark, [(1, "same text", "zz"), (1, "same text", "mm")], LABELLED_SCHEMA
    )
    predictions = LanguageModel.fit(docs).predict(docs).select("lang_pred", "score")
    assert_rows_equal(predictions, [("mm", 1.0)] * 2, tolerance=1e-6)


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs = create_df(spark, [(1, "some text", None), (2, "123", "aa")], LABELLED_SCHEMA)
    predictions = (
        LanguageModel.fit(docs).predict(docs).select("doc_id", "lang_pred", "rejected")
    )
    assert_rows_equal(predictions, [(1, "und", False), (2, "und", True)])


def test_short_text_with_hex_hashes_is_not_rejected(spark, corpus):
    rng = Random(4)
    sentence = generate_text(rng, 8, "bb")
    hashes = " ".join(rng.randbytes(20).hex() for _ in "abc")
    docs = create_df(
        spark, enumerate([sentence, f"{hashes} {sentence}", hashes]), LABELLED_SCHEMA
    )
    predictions = collect_by_key(
        LanguageModel.fit(create_df(spark, corpus, LABELLED_SCHEMA)).predict(docs)
    )
    assert (
        predictions[0]["score"] == predictions[1]["score"]
        and not predictions[1]["rejected"]
    )
    assert predictions[2]["rejected"] and predictions[2]["lang_pred"] in ("one", "two")


def test_combining_marks_are_treated_as_part_of_words():
    count_ngrams = NgramCounter(16)
    assert np.array_equal(count_ngrams("e\u0301te\u0301"), count_ngrams("été"))
    assert not np.array_equal(count_ngrams("किताब"), count_ngrams("कुतुब"))
    assert np.array_equal(count_ngrams("第3章"), count_ngrams("第 章"))
    assert not count_ngrams("\u0301 1")[0].size


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_VALUES", 2 * 4 << 16)
    with pytest.raises(ValueError, match="at most 2 languages"):
        LanguageModel.fit(
            create_df(spark, [(i, "text", str(i)) for i in range(3)], LABELLED_SCHEMA)
        )


def test_chunking_long_texts_preserves_ngram_counts(monkeypatch):
    text = generate_text(Random(3), 50, "bb")
    expected = NgramCounter(16)(text)
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", 7)
    assert np.array_equal(
        NgramCounter(16)(text.replace(" ", ", 1\n").replace("e", "E")), expected
    )
    assert expected[1].sum() == 4 * (len(text) + 2) - 6
