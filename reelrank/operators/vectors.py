"""Export rows and columns of the rating matrix as arrays. Computations use the long format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BITS = 16
BLOCK_BITS = 5


def build_sparse_chunks(
    ratings: DataFrame, owner: str, member: str, chunk_bits: int = CHUNK_BITS
) -> DataFrame:
    """Build a sparse vector per ``owner``, in chunks spanning ``2^chunk_bits`` ``member`` ids.

    Returns ``owner``, ``chunk_no``, ascending ``ids``, their ``ratings`` and ``square_sum``. Given
    one rating per pair, row size is bounded by the chunk width, even for heavily skewed keys.
    """
    chunks = ratings.groupBy(
        owner, F.shiftright(member, chunk_bits).alias("chunk_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct(member, "rating"))).alias("cells"),
        F.sum(F.col("rating") * F.col("rating")).alias("square_sum"),
    )
    return chunks.select(
        owner,
        "chunk_no",
        F.col("cells")[member].alias("ids"),
        F.col("cells")["rating"].alias("ratings"),
        "square_sum",
    )


def build_sparse_vectors(ratings: DataFrame, owner: str, member: str) -> DataFrame:
    """Build one row per ``owner`` with ``length``, ascending ``ids``, ``ratings`` and ``norm``.

    A skewed key's chunks are collected and sorted in parallel; a single task only concatenates them.
    Spark limits a row to 2 GB, about 130 million ratings; beyond that, use ``build_sparse_chunks``.
    """
    vectors = (
        build_sparse_chunks(ratings, owner, member)
        .groupBy(owner)
        .agg(
            F.sum(F.size("ids")).alias("length"),
            F.sort_array(F.collect_list(F.struct("chunk_no", "ids", "ratings"))).alias(
                "chunks"
            ),
            F.sqrt(F.sum("square_sum")).alias("norm"),
        )
    )
    return vectors.select(
        owner,
        "length",
        F.flatten("chunks.ids").alias("ids"),
        F.flatten("chunks.ratings").alias("ratings"),
        "norm",
    )


def build_dense_item_blocks(
    ratings: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Build zero-filled item vectors, indexed by user id, in blocks of ``2^block_bits`` ``cells``.

    Empty blocks are omitted, so gaps between ids use no storage.
    """
    block_size = 2**block_bits
    offset = F.col("user_id").bitwiseAND(block_size - 1).cast("int")
    blocks = ratings.groupBy(
        "item_id", F.shiftright("user_id", block_bits).alias("block_no")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct(offset, "rating"))).alias("filled")
    )
    cells = [
        F.coalesce(F.try_element_at("filled", F.lit(idx)), F.lit(0.0))
        for idx in range(block_size)
    ]
    return blocks.select("item_id", "block_no", F.array(*cells).alias("cells"))
