"""Feature scaling and the persisted clustering model (a scaler and cluster centers).

Spark ML's scalers are not used because they divide by the sample standard deviation and map a constant
column to 0.5. These models require the population standard deviation and 0, respectively.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohorts.functions.frames import collect_bounded, create_local_df
from cohorts.functions.vectors import literal, with_nearest_center

# The SQL aggregates that compute a feature's offset and scale, by scaling method.
METHODS = {
    "standard": ("avg(value)", "stddev_pop(value)"),
    "minmax": ("min(value)", "max(value) - min(value)"),
}


class InvalidModelError(ValueError):
    """Raised when a saved scaler or model fails validation."""


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(value - offset) / scale``; a null value or a scale of 0 gives 0."""

    features: tuple[str, ...]
    offsets: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] | None = None,
        method: str = "standard",
    ) -> "Scaler":
        """Fit a scaler to ``features`` (all numeric columns by default) in a single pass."""
        if method not in METHODS:
            raise ValueError(
                f"unknown scaling method {method!r}; use {' or '.join(METHODS)}"
            )
        features = tuple(features or get_numeric_columns(df))
        offset_sql, scale_sql = METHODS[method]
        values_sql = ", ".join(f"double({feature})" for feature in features)
        stats = (
            df.selectExpr(f"posexplode(array({values_sql})) AS (axis, value)")
            .groupBy("axis")
            .agg(
                F.expr(f"coalesce({offset_sql}, 0)"),
                F.expr(f"if(min(value) < max(value), {scale_sql}, 0)"),
            )
        )
        params_by_axis = {axis: params for axis, *params in stats.collect()}
        offsets, scales = zip(
            *(params_by_axis.get(axis, (0.0, 0.0)) for axis in range(len(features)))
        )
        return cls(features, offsets, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return ``userid`` and one scaled column per feature."""
        return df.selectExpr(
            "userid",
            *(f"{sql} AS {name}" for name, sql in zip(self.features, self._formulas())),
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Return ``userid`` and the scaled features assembled into a ``vector`` array."""
        return df.selectExpr(
            "userid", f"array({', '.join(self._formulas())}) AS vector"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaler as one row per feature."""
        rows = zip(self.features, self.offsets, self.scales)
        return create_local_df(
            spark, rows, "feature string, offset double, scale double"
        )

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Load a saved scaler for ``features``."""
        offsets, scales = _load_parameter_arrays(df, features, ["offset", "scale"])
        return cls(tuple(features), tuple(offsets.tolist()), tuple(scales.tolist()))

    def _formulas(self) -> list[str]:
        return [
            (
                f"coalesce(({feature} - {literal(offset)}) / {literal(scale)}, 0D)"
                if scale
                else "0D"
            )
            for feature, offset, scale in zip(self.features, self.offsets, self.scales)
        ]


@dataclass(frozen=True)
class ClusterModel:
    """A scaler and the cluster centers, one per row, in the scaled feature space."""

    scaler: Scaler
    centers: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        """Assign each user to the nearest center, returning its ``cluster`` and the ``distance`` to it."""
        return with_nearest_center(self.scaler.points(df), self.centers).drop("vector")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per feature, using the schema of the ``saved_model`` input."""
        rows = zip(
            self.scaler.features,
            self.scaler.offsets,
            self.scaler.scales,
            self.centers.T.tolist(),
        )
        return create_local_df(
            spark,
            rows,
            "feature string, scaler_mean double, scaler_scale double, centers array<double>",
        )

    @classmethod
    def from_table(cls, df: DataFrame, features: Sequence[str]) -> "ClusterModel":
        """Load and validate a saved model for ``features``, ignoring rows for other features."""
        offsets, scales, centers = _load_parameter_arrays(
            df, features, ["scaler_mean", "scaler_scale", "centers"]
        )
        return cls(
            Scaler(tuple(features), tuple(offsets.tolist()), tuple(scales.tolist())),
            centers.T,
        )


def _load_parameter_arrays(
    df: DataFrame, features: Sequence[str], columns: Sequence[str]
) -> list[np.ndarray]:
    """Collect each of ``columns`` into an array with one row per feature, validating that all values are finite."""
    feature_params = df.filter(F.col("feature").isin(*features)).select(
        "feature", *columns
    )
    rows_by_feature = {
        row.feature: row
        for row in collect_bounded(
            feature_params, len(features), "rows for the model's features"
        )
    }
    missing = [feature for feature in features if feature not in rows_by_feature]
    if missing:
        raise InvalidModelError(f"the model lacks the features {', '.join(missing)}")
    arrays = []
    for column in columns:
        values = [rows_by_feature[feature][column] for feature in features]
        if len({np.shape(value) for value in values}) > 1 or not np.size(values):
            raise InvalidModelError(
                f"the model's lists of {column} are empty or uneven"
            )
        arrays.append(np.array(values, dtype=float))
        if not np.isfinite(arrays[-1]).all():
            raise InvalidModelError(
                f"the model has a null or non-finite figure in {column}"
            )
    return arrays
