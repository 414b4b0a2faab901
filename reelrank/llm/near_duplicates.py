"""Group documents whose bags of word shingles have a high weighted Jaccard similarity.

1. Deduplicate documents with identical bags.
2. Assign the remaining documents to LSH buckets by banding their BagMinHash signatures.
3. Verify each document against a single representative of its buckets. This connects a group of
   near-duplicates with one comparison per member, regardless of group size.
4. If a bucket still spans multiple groups, run an exact similarity join on its members to find
   cross-group matches. No bucket has to be capped or expanded into all of its pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from reelrank.llm.components import find_connected_components
from reelrank.llm.texts import to_struct_array, map_texts, with_struct_fields
from reelrank.operators.ordering import top_per_group
from reelrank.storage.scratch import materialize

_TOKENS_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "fingerprint": pa.binary(), "buckets": _TOKENS_TYPE}
)


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The defaults miss about 3 in a million pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_width: int = 5

    def __post_init__(self) -> None:
        counts = (self.shingle_words, self.n_bands, self.band_width)
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                f"The threshold must lie in (0, 1] and the counts be positive: {self}"
            )


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each ``doc_id`` with its near-duplicate ``group_id`` and a ``kept`` flag.

    ``group_id`` is the lowest id in the connected component, and only that document is ``kept``.
    Two documents match if their weighted Jaccard similarity (sum of minimum shingle counts over sum
    of maximum counts) is at least the threshold. Every match is verified on the full bags,
    regardless of size.

    Null, empty and blank texts never match. Rows sharing a ``doc_id`` are treated as one document
    with the matches of all its texts. Rows with a null ``doc_id`` and any other columns are
    ignored. Empty input returns no rows.
    """
    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    sketches = materialize(
        with_struct_fields(texts, _sketch_column(settings)).drop("text")
    )
    non_empty = sketches.filter(F.col("size") > 0)
    min_doc_id = F.min("doc_id").alias("other_id")
    exact_matches = lookup_join(
        non_empty, non_empty.groupBy("fingerprint").agg(min_doc_id), "fingerprint"
    )
    distinct_sketches = non_empty.groupBy("fingerprint", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )

    members = materialize(_find_shared_buckets(distinct_sketches))
    candidates = materialize(members.select("doc_id").distinct())
    candidate_texts = texts.join(candidates, "doc_id", "left_semi").distinct()
    bags = materialize(
        candidate_texts.select("doc_id", _tokens_column(settings).alias("tokens"))
    )

    representative_edges = materialize(
        _verify_pairs(_pair_with_representatives(members), bags, settings.threshold)
    )
    unresolved_docs = _find_docs_in_mixed_buckets(
        members, find_connected_components(candidates, representative_edges)
    )
    cross_group_pairs = _find_cross_group_candidates(
        bags.join(unresolved_docs, "doc_id"), settings.threshold
    )
    edges = (
        exact_matches.select("doc_id", "other_id")
        .filter(F.col("doc_id") != F.col("other_id"))
        .union(representative_edges)
        .union(_verify_pairs(cross_group_pairs, bags, settings.threshold))
    )
    groups = find_connected_components(sketches.select("doc_id").distinct(), edges)
    is_canonical = F.col("doc_id") == F.col("component_id")
    return groups.withColumn("kept", is_canonical).withColumnRenamed(
        "component_id", "group_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, preserving all columns.

    Ties on ``doc_id`` are broken by ascending text, then by the other columns serialised as JSON.
    Rows with a null ``doc_id`` are always kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, settings)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    rows = docs.filter(has_id).select("doc_id", F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("row.text"), tiebreaker
    )
    canonical_rows = rows.join(duplicate_ids, "doc_id", "left_anti")
    ranked = canonical_rows.withColumn("place", F.row_number().over(dedup_window))
    return (
        ranked.filter(F.col("place") == 1).select("row.*").union(docs.filter(~has_id))
    )


def _sketch_column(settings: MinHashSettings) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, settings.shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(bag.values.to_numpy()) for bag in bags.tokens()
        ]
        keys = compute_band_keys(
            compute_signatures(bags, settings.n_bands * settings.band_width),
            settings.n_bands,
        )
        offsets = np.arange(len(texts) + 1) * settings.n_bands
        buckets = pa.ListArray.from_arrays(offsets, keys.ravel())
        return to_struct_array(_SKETCH_TYPE, bags.sizes(), fingerprints, buckets)

    return map_texts(compute_sketches, _SKETCH_TYPE)


def _tokens_column(settings: MinHashSettings) -> Column:
    return map_texts(
        lambda texts: build_shingle_bags(texts, settings.shingle_words).tokens(),
        _TOKENS_TYPE,
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and member ``count`` for buckets with more than one member."""
    members = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    return lookup_join(
        members, members.groupBy("bucket").count().filter(F.col("count") > 1), "bucket"
    )


def _pair_with_representatives(members: DataFrame) -> DataFrame:
    """Pair each document with the most frequent representative of its buckets, other than itself.

    A bucket's representative is the member with the largest total bucket size. Among edited copies
    this is the one closest to the original, so the others are more similar to it than to each other.
    """
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    ranked = members.withColumn(
        "rank", F.struct(centrality.alias("centrality"), "doc_id")
    )
    representatives = ranked.groupBy("bucket").agg(
        F.max("rank")["doc_id"].alias("other_id")
    )
    pairs = lookup_join(members, representatives, "bucket").filter(
        F.col("doc_id") != F.col("other_id")
    )
    return pairs.groupBy("doc_id").agg(F.mode("other_id", True).alias("other_id"))


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    other_bags = bags.toDF("other_id", "other_tokens")
    paired_bags = lookup_join(
        lookup_join(pairs, bags, "doc_id"), other_bags, "other_id"
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    similarity = _jaccard(overlap, F.size("tokens"), F.size("other_tokens"))
    return paired_bags.filter(similarity >= threshold).select("doc_id", "other_id")


def _find_docs_in_mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents that share a bucket with another group."""
    member_groups = members.join(groups.toDF("doc_id", "group"), "doc_id")
    mixed_buckets = _find_cross_group_keys(member_groups, "bucket").select("bucket")
    return (
        lookup_join(member_groups, mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "group")
        .distinct()
    )


def _find_cross_group_candidates(bags: DataFrame, threshold: float) -> DataFrame:
    """Find cross-group candidate pairs by prefix filtering, with no false negatives.

    Tokens are ordered by frequency. A token's ``room`` is the number of tokens from it through the
    most frequent one in the bag. The overlap of two bags is at most the ``room`` of their rarest
    shared token in either bag, so documents that only quote the same passage are never paired
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008).
    """
    bags_with_size = bags.withColumn("size", F.size("tokens"))
    postings = bags_with_size.select(
        "doc_id", "group", "size", F.explode("tokens").alias("token")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "token"
    )
    prefixes = (
        lookup_join(postings, _find_cross_group_keys(postings, "token"), "token")
        .select(
            "token", "group", "doc_id", "size", F.row_number().over(frequency_window)
        )
        .toDF("token", "group", "doc_id", "size", "room")
        .filter(F.col("room") / F.col("size") >= threshold)
    )
    pruned_prefixes = materialize(_prune_prefixes(materialize(prefixes), threshold))

    # Join through per-token group statistics first to avoid self-joining a large group.
    group_stats = pruned_prefixes.groupBy(
        "token", F.col("group").alias("other_group")
    ).agg(F.min("size").alias("other_size"), F.max("room").alias("other_room"))
    may_match = (
        _jaccard_upper_bound(F.least("room", "other_room"), F.col("other_size"))
        >= threshold
    )
    is_ordered_pair = F.col("group") < F.col("other_group")
    probes = lookup_join(pruned_prefixes, group_stats, "token").filter(
        is_ordered_pair & may_match
    )
    other_prefixes = pruned_prefixes.toDF(
        "token", "other_group", "other_id", "other_size", "other_room"
    )
    pairs = lookup_join(
        probes.drop("other_size", "other_room"),
        other_prefixes,
        ["token", "other_group"],
    )
    return pairs.filter(may_match).select("doc_id", "other_id").distinct()


def _prune_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Drop prefix entries that cannot match even the smallest bag with that token in another group."""
    min_sizes = prefixes.groupBy("token", "group").agg(F.min("size").alias("size"))
    two_smallest = (
        top_per_group(min_sizes, ["token"], ["size", "group"], 2)
        .groupBy("token")
        .agg(
            F.min_by("group", "rank").alias("first_group"),
            F.min("size").alias("first_size"),
            F.max(F.when(F.col("rank") == 2, F.col("size"))).alias("second_size"),
        )
    )
    is_first_group = F.col("group") == F.col("first_group")
    min_other_size = F.when(is_first_group, F.col("second_size")).otherwise(
        F.col("first_size")
    )
    prefixes_with_sizes = lookup_join(prefixes, two_smallest.dropna(), "token")
    may_match = _jaccard_upper_bound(F.col("room"), min_other_size) >= threshold
    return prefixes_with_sizes.filter(may_match).select(prefixes.columns)


def _find_cross_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one group, with their ``frequency``."""
    spans_groups = (F.min("group") < F.max("group")).alias("spans")
    key_stats = df.groupBy(key).agg(F.count("*").alias("frequency"), spans_groups)
    return key_stats.filter("spans").drop("spans")


def _jaccard_upper_bound(max_overlap: Column, min_other_size: Column) -> Column:
    return _jaccard(max_overlap, F.col("size"), F.greatest(min_other_size, max_overlap))


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return F.try_divide(overlap, size + other_size - overlap)
