"""The sparse user-artist matrix of play counts, stored as one row per non-zero cell."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohorts.functions.frames import as_array_subquery, materialize_in_memory
from cohorts.functions.joins import (
    join_group_aggregate,
    filter_by_key_frequency,
    lookup_join,
)
from cohorts.functions.ranking import (
    SortOrder,
    with_running_total,
    top_n_overall,
    top_n_per_group,
)
from cohorts.workspace import materialize

TOP_ARTISTS_LIMIT = 10
PREVIEW_SIZE = 100


class PlayMatrix:
    """Cells of ``userid, artist_name, play_count``, materialized for reuse, and their marginal totals."""

    def __init__(self, cells: DataFrame):
        self.cells = materialize(cells)

    @cached_property
    def users(self) -> DataFrame:
        """The ``total_plays`` and non-zero cell count (``degree``) per ``userid``."""
        return self._margin("userid")

    @cached_property
    def artists(self) -> DataFrame:
        """The ``total_plays`` and non-zero cell count (``degree``) per ``artist_name``."""
        return self._margin("artist_name")

    def _margin(self, key: str) -> DataFrame:
        return self.cells.groupBy(key).agg(
            F.expr("sum(play_count) AS total_plays"), F.expr("count(*) AS degree")
        )


def build_filter_stages(
    listens: DataFrame, min_artist_plays: int, min_user_plays: int
) -> dict[str, DataFrame]:
    """Return the play counts before filtering, after the artist filter and after the user filter.

    The filters run on aggregated counts, so the log is scanned only once.
    """
    loaded = materialize(
        listens.groupBy("userid", "artist_name").agg(F.count("*").alias("play_count"))
    )
    artists_filtered = filter_by_key_frequency(
        loaded, "artist_name", min_artist_plays, "play_count"
    )
    users_filtered = filter_by_key_frequency(
        artists_filtered, "userid", min_user_plays, "play_count"
    )
    return {
        "loaded": loaded,
        "artists_filtered": artists_filtered,
        "users_filtered": users_filtered,
    }


def play_counts(
    listens: DataFrame, min_artist_plays: int, min_user_plays: int
) -> DataFrame:
    """Return the play counts per user and artist after both filters."""
    return build_filter_stages(listens, min_artist_plays, min_user_plays)[
        "users_filtered"
    ]


def normalize_by_user(cells: DataFrame) -> DataFrame:
    """Convert each play count to its ``share`` of the user's total plays."""
    with_totals = join_group_aggregate(
        cells, ["userid"], F.expr("sum(play_count) AS total_plays")
    )
    return with_totals.selectExpr(
        "userid", "artist_name", "play_count / total_plays AS share"
    )


def compute_sparsity(cells: DataFrame) -> DataFrame:
    """Return one row with the matrix shape and the fraction of cells that are zero."""
    shape = cells.selectExpr(
        "count(DISTINCT userid) AS n_users",
        "count(DISTINCT artist_name) AS n_artists",
        "count(*) AS nonzero_cells",
    )
    return shape.selectExpr(
        "*", "1 - try_divide(nonzero_cells, double(n_users) * n_artists) AS sparsity"
    )


def artist_index(cells: DataFrame) -> DataFrame:
    """Assign each artist a zero-based column index, sorting names in code point order."""
    indexed = with_running_total(
        cells.select("artist_name").distinct(), ["artist_name"], F.lit(1), "place"
    )
    return indexed.selectExpr("artist_name", "int(place) AS artist_index")


def to_sparse_vectors(cells: DataFrame, index: DataFrame) -> DataFrame:
    """Build a sparse vector per user: ``size``, ascending ``indices`` and their ``play_counts``."""
    entries = F.expr(
        "sort_array(collect_list(struct(artist_index, play_count))) AS entries"
    )
    per_user = lookup_join(cells, index, ["artist_name"]).groupBy("userid").agg(entries)
    return per_user.select(
        "userid",
        index.selectExpr("int(count(*))").scalar().alias("size"),
        F.expr("entries.artist_index AS indices"),
        F.expr("entries.play_count AS play_counts"),
    )


def top_artists_per_user(cells: DataFrame, limit: int = TOP_ARTISTS_LIMIT) -> DataFrame:
    """Return each user's most played artists."""
    ranked = top_n_per_group(
        cells, ["userid"], [F.desc("play_count"), "artist_name"], limit
    )
    return ranked.select("userid", "rank", "artist_name", "play_count")


def build_column_mapping(
    matrix: PlayMatrix, num_artists: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Map the most played artists to their ``column`` names in the pivoted table."""
    ranked = top_n_overall(
        matrix.artists, [F.desc("total_plays"), "artist_name"], num_artists
    )
    return ranked.selectExpr(
        "format_string('artist_%02d', rank) AS column",
        "rank",
        "artist_name",
        "total_plays",
    )


def pivot_by_artist(
    matrix: PlayMatrix, column_mapping: DataFrame, num_artists: int = TOP_ARTISTS_LIMIT
) -> DataFrame:
    """Pivot play counts to one row per user and one column per artist in ``column_mapping``."""
    columns = [
        F.expr(f"sum(if(rank = {rank}, play_count, 0)) AS artist_{rank:02d}")
        for rank in range(1, num_artists + 1)
    ]
    ranked_cells = lookup_join(
        matrix.cells,
        column_mapping.select("artist_name", "rank"),
        ["artist_name"],
        "left",
    )
    return ranked_cells.groupBy("userid").agg(*columns)


def build_preview(matrix: PlayMatrix, size: int = PREVIEW_SIZE) -> DataFrame:
    """Build a grid of ``played`` flags for the first ``size`` users and the first ``size`` artists."""
    users = build_chart_axis(matrix.users.select("userid"), ["userid"], size, "row_no")
    artists = build_chart_axis(
        matrix.artists.select("artist_name"), ["artist_name"], size, "col_no"
    )
    grid = build_chart_grid(matrix, users, artists)
    return grid.selectExpr(
        "row_no", "col_no", "userid", "artist_name", "play_count > 0 AS played"
    )


def build_chart_axis(
    labels: DataFrame, order: SortOrder, size: int, index_col: str
) -> DataFrame:
    """Return at most ``size`` users or artists, with a zero-based index in ``index_col``."""
    return materialize_in_memory(
        top_n_overall(labels, order, size, index_col).withColumn(
            index_col, F.expr(f"{index_col} - 1")
        ),
        size,
        "labels",
    )


def build_chart_grid(
    matrix: PlayMatrix, users: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build the dense submatrix for two chart axes, including zeros. The axis lengths determine its size."""
    selected_cells = matrix.cells.join(F.broadcast(users), "userid", "semi").join(
        F.broadcast(artists), "artist_name", "semi"
    )
    grid = users.withColumn("columns", as_array_subquery(artists)).selectExpr(
        *users.columns, "inline(columns)"
    )
    return grid.join(
        F.broadcast(selected_cells), ["userid", "artist_name"], "left"
    ).fillna(0, ["play_count"])
