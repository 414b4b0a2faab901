"""Identify languages with a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as a unit vector of hashed character n-grams. Each language has several
centroids to cover different scripts or registers. A text is rejected if it is much farther from its
nearest centroid than training texts of similar length, since it is probably in an unknown language.

Document frequencies and rejection thresholds are computed from all training rows; only clustering
uses a sample. Model size is bounded by ``MAX_MODEL_VALUES`` regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import sqrt
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import (
    as_objects,
    to_struct_array,
    map_texts,
    text_slices,
    sanitise_text,
    with_struct_fields,
)
from reelrank.operators.ordering import top_per_group

UNDETERMINED = "und"

LONGEST_NGRAM = 4
CHARACTERS_PER_STEP = 1 << 18
MAX_MODEL_VALUES = 1 << 26
MAX_SWEEPS = 15

# Clusters below this share of a language's sample are treated as outliers (e.g. mislabelled texts).
MIN_CLUSTER_SHARE = 0.05

# Oversampling margin, in standard deviations, for the candidate texts ranked to select a sample.
_SAMPLE_MARGIN = 8

# Texts are bucketed into length classes by the bit length of their n-gram count.
_N_LENGTH_CLASSES = 40

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_VECTOR = pa.struct(
    {"features": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}
)
_PREDICTION = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "n_grams": pa.int64(),
    }
)


@dataclass(frozen=True)
class CentroidSettings:
    """Hyperparameters for fitting a model.

    Centroids are fitted on at most ``max_sample_per_language`` distinct texts per language,
    sampled by hash. A text is rejected if its cosine similarity is below ``tolerance`` times the
    mean similarity of the training texts with the same predicted language and length class.
    """

    centroids_per_language: int = 4
    max_sample_per_language: int = 1000
    hash_bits: int = 16
    tolerance: float = 0.5


class NgramCounter:
    """Count hashed character n-grams of lowercased words, collapsing non-word runs to one separator.

    Words consist of NFC-normalised letters and combining marks, such as the vowel signs of Indic
    scripts. Hashes and serial numbers carry no language signal, so they are ignored unless the text
    has no other letters.
    """

    def __init__(self, hash_bits: int):
        self._hash_bits = hash_bits
        self._classes = np.zeros(0, np.uint8)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and counts, both empty if it has no letters."""
        codepoints = np.frombuffer(
            normalize("NFC", f" {text} ").lower().encode("utf-32-le"), "<u4"
        )
        categories = self._classes_of(codepoints)
        is_letter = categories == ord("L")
        if not is_letter.any():
            return np.zeros((2, 0), np.int64)
        in_word = _mask_alphanumeric_ids(codepoints, is_letter) | (
            categories == ord("M")
        )
        codepoints = (codepoints * in_word)[
            in_word | np.append(True, in_word[:-1])
        ] + np.uint32(1)
        features, counts = self._count(codepoints, 0)
        for start in range(CHARACTERS_PER_STEP, len(codepoints), CHARACTERS_PER_STEP):
            chunk_features, chunk_counts = self._count(codepoints, start)
            features, inverse = np.unique(
                np.append(features, chunk_features), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, chunk_counts))
        return features.astype(np.int64), counts

    def _classes_of(self, codepoints: np.ndarray) -> np.ndarray:
        """Look up each code point's major Unicode category, extending the cache as needed."""
        if uncached := range(len(self._classes), codepoints.max() + 1):
            major_categories = "".join(map(category, map(chr, uncached)))[::2].encode()
            self._classes = np.append(
                self._classes, np.frombuffer(major_categories, np.uint8)
            )
        return self._classes.take(codepoints)

    def _count(
        self, codepoints: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that begin in the ``CHARACTERS_PER_STEP``-sized chunk at ``start``."""
        hashes = np.zeros_like(codepoints[start : start + CHARACTERS_PER_STEP])
        features = []
        for offset in range(start, start + LONGEST_NGRAM):
            next_chars = codepoints[offset : offset + CHARACTERS_PER_STEP]
            hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            features.append(hashes)
        return np.unique(
            np.concatenate(features) >> (32 - self._hash_bits), return_counts=True
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one ``centroids`` column and ``min_scores`` row per ``languages`` entry."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    min_scores: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: CentroidSettings = CentroidSettings()
    ) -> "LanguageModel":
        """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

        Duplicate rows count towards the statistics but are deduplicated in the sample. Other
        columns are ignored. If no rows qualify, the model has no languages.
        """
        labelled_df = docs.select(
            F.col("lang").cast("string"), sanitise_text().alias("text")
        )
        labelled_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        idf = _inverse_document_frequencies(labelled_df, settings.hash_bits)
        languages, centroids = _fit_centroids(
            _sample_per_language(labelled_df, settings), idf, settings
        )
        model = cls(
            languages, idf, centroids, np.zeros((len(languages), _N_LENGTH_CLASSES))
        )
        return replace(
            model, min_scores=settings.tolerance * model._mean_scores(labelled_df)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``n_grams`` columns.

        Predictions use only ``text``, without truncation. A rejected text is still assigned its
        nearest language, and ties are broken alphabetically. A text that is null or has no letters
        is labelled ``und``, scores 0 and is rejected. A model with no languages also labels all
        other texts ``und``, but does not reject them. Columns with the same names are overwritten.
        """
        model = (self.languages, self.idf, self.centroids, self.min_scores)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        def classify(texts: pa.Array) -> pa.Array:
            languages, idf, centroids, min_scores = broadcast_model.value
            predictions = []
            for features, weights, n_grams in _iter_tfidf_vectors(texts, idf):
                if n_grams and languages:
                    cosines = weights @ centroids.take(features, axis=0)
                    nearest = cosines.argmax()
                    score = min(float(cosines[nearest]), 1.0)
                    is_rejected = score < min_scores[nearest, n_grams.bit_length()]
                    predictions.append(
                        (languages[nearest], score, is_rejected, n_grams)
                    )
                else:
                    predictions.append((UNDETERMINED, 0.0, not n_grams, n_grams))
            return to_struct_array(_PREDICTION, *zip(*predictions))

        return with_struct_fields(docs, map_texts(classify, _PREDICTION))

    def _mean_scores(self, labelled_df: DataFrame) -> np.ndarray:
        """Return mean scores per centroid and length class, interpolating gaps with class 0 fixed at 0."""
        length_class = F.length(F.bin("n_grams")).alias("length_class")
        means = (
            self.predict(labelled_df).groupBy("lang_pred", length_class).avg("score")
        )
        curves = {language: [(0, 0.0)] for language in (UNDETERMINED, *self.languages)}
        for language, *point in sorted(means.collect()):
            curves[language].append(point)
        length_classes = np.arange(_N_LENGTH_CLASSES)
        return np.array(
            [np.interp(length_classes, *zip(*curves[lang])) for lang in self.languages]
        )


def _mask_alphanumeric_ids(codepoints: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Exclude ASCII alphanumeric runs containing a digit from ``is_letter``, unless no letters remain."""
    is_digit = (codepoints >= ord("0")) & (codepoints <= ord("9"))
    if not is_digit.any():
        return is_letter
    is_ascii_alnum = is_digit | (is_letter & (codepoints < 128))
    starts = np.flatnonzero(np.diff(is_ascii_alnum, prepend=~is_ascii_alnum[0]))
    in_id = np.logical_or.reduceat(is_digit, starts).repeat(
        np.diff(starts, append=len(codepoints))
    )
    is_word_letter = is_letter & ~in_id
    return is_word_letter if is_word_letter.any() else is_letter


def _iter_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each text's feature indices, L2-normalised TF-IDF weights and n-gram count."""
    count_ngrams = NgramCounter(len(idf).bit_length() - 1)
    for features, counts in map(count_ngrams, as_objects(texts)):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        yield features, weights / np.linalg.norm(weights), int(counts.sum())


def _inverse_document_frequencies(labelled_df: DataFrame, hash_bits: int) -> np.ndarray:
    n_features = 1 << hash_bits

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at index n_features holds the total document count.
        count_ngrams = NgramCounter(hash_bits)
        frequencies = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            frequencies[n_features] += len(batch)
            for row_slice in text_slices(batch["text"]):
                for features, _ in map(
                    count_ngrams, as_objects(batch["text"][row_slice])
                ):
                    frequencies[features] += 1
        seen_features = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"feature": seen_features, "n_docs": frequencies[seen_features]}
        )

    partial_counts = labelled_df.select("text").mapInArrow(
        count_documents, "feature long, n_docs long"
    )
    features, n_docs = partial_counts.groupBy("feature").sum("n_docs").toArrow().columns
    frequencies = np.ones(n_features + 1)
    frequencies[features.to_numpy()] += n_docs.to_numpy()
    return (1 + np.log(frequencies[n_features] / frequencies[:n_features])).astype(
        np.float32
    )


def _sample_per_language(
    labelled_df: DataFrame, settings: CentroidSettings
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes in each language.

    Hashes are uniformly distributed, so a text's rank can be estimated from its hash and the
    language's text count. Only texts with a low estimated rank are shuffled and ranked, regardless
    of how many texts the language has.
    """
    hashed_df = labelled_df.withColumn("hash", F.xxhash64("text"))
    max_languages = (
        MAX_MODEL_VALUES >> settings.hash_bits
    ) // settings.centroids_per_language
    text_counts = hashed_df.groupBy("lang").agg(
        F.count_distinct("hash").alias("n_texts")
    )
    collected_counts = text_counts.limit(max_languages + 1).toArrow()
    if len(collected_counts) > max_languages:
        raise ValueError(
            f"These settings allow at most {max_languages} languages: {settings}"
        )
    text_counts = F.broadcast(
        labelled_df.sparkSession.createDataFrame(collected_counts, text_counts.schema)
    )

    sample_size = settings.max_sample_per_language
    estimated_rank = (F.col("hash") / 2.0**64 + 0.5) * F.col("n_texts")
    is_candidate = estimated_rank <= (sqrt(sample_size) + _SAMPLE_MARGIN / 2) ** 2
    candidates = (
        hashed_df.join(text_counts, "lang")
        .filter(is_candidate)
        .drop("n_texts")
        .distinct()
    )
    return top_per_group(candidates, ["lang"], ["hash"], sample_size).drop("rank")


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, settings: CentroidSettings
) -> tuple[list[str], np.ndarray]:
    """Cluster each language in parallel; return the centroid labels and a matrix with a column per centroid."""

    def vectorize(texts: pa.Array) -> pa.Array:
        features, weights, _ = zip(*_iter_tfidf_vectors(texts, idf))
        return to_struct_array(
            _VECTOR, [indices.astype(np.int32) for indices in features], weights
        )

    def cluster_language(group: pa.Table) -> pa.Table:
        vectors = [
            (
                group["features"][i].values.to_numpy(),
                group["weights"][i].values.to_numpy(),
            )
            for i in np.argsort(group["hash"].to_numpy())
        ]
        centroid_matrix = _spherical_kmeans(
            vectors, len(idf), settings.centroids_per_language
        )
        centroids = pa.array(list(centroid_matrix), pa.list_(pa.float32()))
        return pa.table(
            {"lang": group["lang"][: len(centroid_matrix)], "centroid": centroids}
        )

    vectors = with_struct_fields(sample, map_texts(vectorize, _VECTOR)).drop("text")
    centroids_df = vectors.groupBy("lang").applyInArrow(
        cluster_language, "lang string, centroid array<float>"
    )
    languages, centroids = centroids_df.toArrow().sort_by("lang").columns
    matrix = centroids.combine_chunks().flatten().to_numpy().reshape(-1, len(idf))
    return languages.to_pylist(), np.ascontiguousarray(matrix.T)


def _spherical_kmeans(
    vectors: list[tuple[np.ndarray, np.ndarray]], n_features: int, n_clusters: int
) -> np.ndarray:
    """Run k-means with cosine similarity on sparse unit vectors and return unit-length centroids."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(MAX_SWEEPS):
        sums = np.zeros((n_clusters, n_features), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sizes = np.bincount(assignments, minlength=n_clusters)
        sums = sums[sizes >= min(MIN_CLUSTER_SHARE * len(vectors), sizes.max())]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
        nearest = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
        if np.array_equal(nearest, assignments):
            break
        assignments = np.array(nearest)
    return centroids
