"""Jobs that build and transform the user-artist matrix from the filtered log."""

from pyspark.sql import DataFrame, SparkSession

from cohorts.operators import matrix
from cohorts.options import DEFAULTS, Options
from cohorts.plans.study import Study


def play_counts(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Count plays by user and artist, with one row per non-zero matrix cell."""
    return Study(spark, data_dir, options).play_counts


def play_shares(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Normalize each user's row of the matrix to sum to one."""
    return matrix.normalize_by_user(Study(spark, data_dir, options).matrix.cells)


def artist_index(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Assign each artist a column index in the matrix."""
    return matrix.artist_index(Study(spark, data_dir, options).play_counts)


def user_artist_vectors(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish each user's row as a sparse vector, along with the corresponding artist index."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        index = txn.replace("artist_index", matrix.artist_index(study.matrix.cells))
        return txn.replace(
            "user_artist_vectors", matrix.to_sparse_vectors(study.matrix.cells, index)
        )


def top_artist_matrix(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Publish per-user play counts pivoted on the ten most played artists, and the column-to-artist mapping."""
    study = Study(spark, data_dir, options)
    with study.publishing() as txn:
        column_mapping = txn.replace(
            "top_artist_columns", matrix.build_column_mapping(study.matrix)
        )
        return txn.replace(
            "top_artist_matrix", matrix.pivot_by_artist(study.matrix, column_mapping)
        )


def matrix_sparsity(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Compute the matrix dimensions and sparsity (the fraction of zero cells)."""
    return matrix.compute_sparsity(Study(spark, data_dir, options).play_counts)


def sparsity_block(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """Flag non-zero cells in the top-left 100x100 block of the matrix for the sparsity chart."""
    return matrix.build_preview(Study(spark, data_dir, options).matrix)


def top_artists_per_user(
    spark: SparkSession, data_dir: str, options: Options = DEFAULTS
) -> DataFrame:
    """List each user's ten most played artists."""
    return matrix.top_artists_per_user(
        Study(spark, data_dir, options).play_counts, options.top_artists
    )
