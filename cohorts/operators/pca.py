"""PCA of user feature vectors. Spark aggregates the covariance matrix, so the vectors are never collected."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohorts.functions.frames import create_local_df
from cohorts.functions.vectors import dot, mean_and_covariance

# Loading magnitudes within this tolerance are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-length ``components``, one per row, by descending variance. All zero if every feature is constant."""

    features: tuple[str, ...]
    mean: np.ndarray
    components: np.ndarray
    explained_variance_ratio: np.ndarray

    @classmethod
    def fit(
        cls, points: DataFrame, features: Sequence[str], count: int = 2
    ) -> "PrincipalComponents":
        """Fit the first ``count`` components, each signed so that its largest-magnitude loading is positive."""
        if not 1 <= count <= len(features):
            raise ValueError(f"{len(features)} features do not have {count} components")
        mean, covariance = mean_and_covariance(points, len(features))
        total_variance = covariance.trace()
        if total_variance <= 0:
            return cls(
                tuple(features), mean, np.zeros((count, len(features))), np.zeros(count)
            )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = eigenvectors.T[::-1][:count]
        max_indices = np.argmax(
            abs(components)
            >= abs(components).max(axis=1, keepdims=True) - _TIE_TOLERANCE,
            axis=1,
        )
        signs = np.sign(components[np.arange(count), max_indices])
        return cls(
            tuple(features),
            mean,
            components * signs[:, None],
            eigenvalues[::-1][:count].clip(0) / total_variance,
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, or no rows if every feature is constant."""
        rows = [
            (number, feature, float(loading), float(ratio))
            for number, (component, ratio) in enumerate(
                zip(self.components, self.explained_variance_ratio), start=1
            )
            if component.any()
            for feature, loading in zip(self.features, component)
        ]
        return create_local_df(
            spark,
            rows,
            "component int, feature string, loading double, explained_variance_ratio double",
        )

    def project(self, points: DataFrame) -> DataFrame:
        """Replace each ``vector`` with its mean-centered coordinates ``pc1``, ``pc2`` and so on."""
        coordinates = {
            f"pc{number}": dot(component) - float(component @ self.mean)
            for number, component in enumerate(self.components, start=1)
        }
        return points.withColumns(coordinates).drop("vector")
