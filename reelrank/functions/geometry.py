"""Vector distance and similarity expressions based on dot products and squared norms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_SCALE = 1e9


def squared_distance(
    squared_norm: Column, other_squared_norm: Column, dot_product: Column
) -> Column:
    """Return the squared Euclidean distance.

    The result is rounded to nine decimals so that summation order cannot break ties or give
    identical vectors a non-zero distance.
    """
    unrounded = squared_norm + other_squared_norm - 2 * dot_product
    return F.abs(F.rint(unrounded * ROUNDING_SCALE)) / ROUNDING_SCALE


def cosine(
    squared_norm: Column, other_squared_norm: Column, dot_product: Column
) -> Column:
    """Return the cosine similarity of two non-zero vectors."""
    return F.least(dot_product / F.sqrt(squared_norm * other_squared_norm), F.lit(1.0))


def ranking_key(score: Column) -> Column:
    """Quantize a score to integer units of 1e-9 so that floating-point noise doesn't break ties."""
    return F.floor(score * ROUNDING_SCALE + 0.5)


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns, unrolled to allow whole-stage codegen."""
    terms = (f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(length))
    return F.expr(" + ".join(terms))
