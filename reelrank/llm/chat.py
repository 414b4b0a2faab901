"""Convert chat logs to training texts, one per conversation that is not a prefix of a longer one.

Services often log the full conversation history with every request. Training on all of these
snapshots would repeat the early turns many times.

A conversation longer than ``TURNS_PER_SEGMENT`` turns is split into segments of at most about that
size, regardless of turn numbering. This spreads a very long conversation over many tasks and rows.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.joins import lookup_join
from reelrank.storage.scratch import materialize

TURNS_PER_SEGMENT = 4096
UNKNOWN_ROLE = "unknown"

_BLOCK_KEY = ["conv_id", "block"]
_SEGMENT_ORDER = ["block", "piece"]
_SEGMENT_KEY = ["conv_id", *_SEGMENT_ORDER]
_TURN_NUMBER_COLUMNS = ["unnumbered", "turn"]
_TURN_ORDER = [*_TURN_NUMBER_COLUMNS, "digest"]
_HASH_COLUMNS = ["hash_high", "hash_low"]
_MAX_TURN_NUMBER = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn's role and text. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn, replacing embedded markers with spaces to prevent turn injection."""
        body = F.concat(role, F.lit("\n"), text)
        markers = [
            re.escape(marker)
            for marker in (self.turn_start, self.turn_end)
            if marker.strip()
        ]
        if markers:
            body = F.regexp_replace(body, "|".join(markers), " ")
        return F.concat(F.lit(self.turn_start), body, F.lit(f"{self.turn_end}\n"))


def format_conversations(
    log: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the maximal conversations in a ``log`` of ``conv_id``, ``turn``, ``role``, ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among duplicates,
    the lowest ``conv_id`` is kept. Returns ``conv_id``, ``n_turns``, ``n_copies``, ``part`` and
    ``text``. A conversation of up to ``TURNS_PER_SEGMENT`` turns is one row, and a longer one has
    one part per segment, numbered from 0.

    Turn numbers are used only for ordering. Duplicate rows count once, and distinct turns with the
    same number are all kept, ordered by content digest. Unnumbered turns sort last. A null role
    becomes ``unknown`` and a null text becomes empty; texts are never truncated. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces empty output.
    """
    turns = _clean_turns(log)
    turn_keys = materialize(turns.select("conv_id", *_TURN_ORDER).distinct())
    assign_segments = _build_segment_transform(turn_keys)
    prefixes = materialize(_compute_prefix_hashes(assign_segments(turn_keys)))
    parts = prefixes.select(*_SEGMENT_KEY, "part").distinct()
    maximal_parts = lookup_join(parts, _find_maximal_conversations(prefixes), "conv_id")

    rendered = template.render(F.col("role"), F.col("text")).alias("rendered")
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, rendered)))
    return (
        assign_segments(turns)
        .join(maximal_parts, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY, "n_turns", "n_copies", "part")
        .agg(F.array_join(sorted_turns["rendered"], "").alias("text"))
        .drop(*_SEGMENT_ORDER)
    )


def _clean_turns(log: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    return log.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce("turn", F.lit(_MAX_TURN_NUMBER)).alias("turn"),
        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _build_segment_transform(turn_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds ``block`` and ``piece``, following the order of distinct turns.

    A long conversation has one block per range of ``TURNS_PER_SEGMENT`` turn numbers. A block that
    is still oversized, because its turns share numbers, is split into pieces. Digests are uniformly
    distributed, so they approximate a turn's rank among those with its number without a sort.
    """

    def find_oversized_groups(turns: DataFrame, keys: list[str]) -> DataFrame:
        return materialize(
            turns.groupBy(keys).count().filter(F.col("count") > TURNS_PER_SEGMENT)
        )

    long_conversations = find_oversized_groups(turn_keys, ["conv_id"])

    def assign_blocks(turns: DataFrame) -> DataFrame:
        block = F.expr(f"if(count IS NULL, 0, turn DIV {TURNS_PER_SEGMENT})")
        with_counts = lookup_join(turns, long_conversations, "conv_id", "left")
        return with_counts.withColumn("block", block).drop("count")

    blocks = assign_blocks(turn_keys)
    oversized_blocks = lookup_join(
        blocks, find_oversized_groups(blocks, _BLOCK_KEY), _BLOCK_KEY, "left_semi"
    )
    n_before = F.sum("count").over(
        Window.partitionBy(_BLOCK_KEY).orderBy(_TURN_NUMBER_COLUMNS)
    ) - F.col("count")
    turn_offsets = (
        oversized_blocks.groupBy(*_BLOCK_KEY, *_TURN_NUMBER_COLUMNS)
        .count()
        .withColumn("n_before", n_before)
    )
    turn_offsets = materialize(turn_offsets.drop("block"))

    fraction = F.conv(F.substring("digest", 1, 8), 16, 10).cast("bigint") / 16**8
    approx_position = F.col("n_before") + F.floor(fraction * F.col("count"))
    piece = F.coalesce(F.floor(approx_position / TURNS_PER_SEGMENT), F.lit(0))
    return lambda turns: (
        lookup_join(
            assign_blocks(turns),
            turn_offsets,
            ["conv_id", *_TURN_NUMBER_COLUMNS],
            "left",
        )
        .withColumn("piece", piece)
        .drop("count", "n_before")
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``position`` and a 128-bit hash of the conversation up to that turn.

    The hash is a running XOR. Each term includes the turn's position, so it is order-sensitive.
    """
    conversation_window = Window.partitionBy("conv_id")
    segments = (
        turns.groupBy(_SEGMENT_KEY)
        .count()
        .select(
            *_SEGMENT_KEY,
            (
                F.row_number().over(conversation_window.orderBy(_SEGMENT_ORDER)) - 1
            ).alias("part"),
            F.sum("count").over(conversation_window).alias("n_turns"),
        )
    )
    with_positions = _with_running_aggregates(
        turns, {"position": F.lit(1)}, F.sum, lambda left, right: left + right
    )
    terms = {
        name: F.xxhash64(F.lit(name), "position", "digest") for name in _HASH_COLUMNS
    }
    hashed = _with_running_aggregates(
        with_positions, terms, F.bit_xor, lambda left, right: left.bitwiseXOR(right)
    )
    return hashed.select(*_SEGMENT_KEY, "position", *_HASH_COLUMNS).join(
        segments, _SEGMENT_KEY
    )


def _with_running_aggregates(
    turns: DataFrame,
    terms: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate per term, combining its in-segment value with earlier segments' total."""
    segment_window = Window.partitionBy(_SEGMENT_KEY).orderBy(_TURN_ORDER)
    conversation_window = Window.partitionBy("conv_id").orderBy(_SEGMENT_ORDER)
    preceding_window = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy(_SEGMENT_KEY).agg(
        *(agg_func(term).alias(name) for name, term in terms.items())
    )
    carries = (
        F.coalesce(agg_func(name).over(preceding_window), F.lit(0)).alias(name)
        for name in terms
    )
    with_carry = turns.join(
        totals.select(*_SEGMENT_KEY, F.struct(*carries).alias("carry")), _SEGMENT_KEY
    )
    running_aggregates = {
        name: combine(F.col("carry")[name], agg_func(term).over(segment_window))
        for name, term in terms.items()
    }
    return with_carry.withColumns(running_aggregates).drop("carry")


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Find the distinct conversations that are not a prefix of a longer one.

    Both sides of the anti-join are aggregated first, so a common prefix is a single row.
    """
    is_last_turn = F.col("position") == F.col("n_turns")
    by_full_hash = prefixes.filter(is_last_turn).groupBy(*_HASH_COLUMNS, "n_turns")
    deduplicated = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter(~is_last_turn).select(_HASH_COLUMNS).distinct()
    return deduplicated.join(proper_prefixes, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )
