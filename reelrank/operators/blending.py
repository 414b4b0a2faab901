"""Linear blending of predictions from multiple models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Blend:
    """A linear ensemble with an ``intercept`` and one weight per prediction column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, scored: DataFrame, columns: Sequence[str]) -> "Blend":
        """Fit a least-squares blend to ``rating`` in one pass; empty input gets equal weights."""
        variables = [*columns, "rating"]
        n_rows, means, covariances = scored.agg(
            F.count("*"),
            F.array(*map(F.avg, variables)),
            F.array(
                *(F.covar_pop(left, right) for left in columns for right in variables)
            ),
        ).first()
        if not n_rows:
            return cls(0.0, dict.fromkeys(columns, 1 / len(columns)))
        cov_matrix = np.reshape(covariances, (len(columns), len(variables)))
        weights = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1], rcond=1e-12)[0]
        return cls(
            float(means[-1] - weights @ means[:-1]),
            dict(zip(columns, weights.tolist())),
        )

    def predict(self, scored: DataFrame) -> DataFrame:
        """Add the blended ``prediction``."""
        terms = (weight * F.col(column) for column, weight in self.weights.items())
        return scored.withColumn("prediction", sum(terms, F.lit(self.intercept)))
