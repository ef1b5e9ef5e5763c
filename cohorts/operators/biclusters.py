"""Summary statistics and scores for biclusters: groups of users together with the artists they play."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohorts.functions.frames import union_by_name
from cohorts.functions.joins import lookup_join
from cohorts.functions.ranking import draw, with_running_total, top_n_per_group
from cohorts.functions.threads import run_concurrently, once
from cohorts.operators.matrix import (
    TOP_ARTISTS_LIMIT,
    PlayMatrix,
    build_chart_axis,
    build_chart_grid,
)
from cohorts.workspace import materialize

HEATMAP_SIZE = 150
# Generate long rank sequences in chunks of this size to avoid building one large array.
_STRIDE = 10_000


class Biclusters:
    """A play matrix with ``bicluster`` labels. Unlabelled users and artists are excluded from all biclusters."""

    def __init__(
        self, matrix: PlayMatrix, user_labels: DataFrame, artist_labels: DataFrame
    ):
        self._matrix = matrix
        self._user_labels = user_labels.select("userid", "bicluster")
        self._artist_labels = artist_labels.select("artist_name", "bicluster")
        self.users = matrix.users.select("userid").join(self._user_labels, "userid")
        self.artists = matrix.artists.select("artist_name").join(
            self._artist_labels, "artist_name"
        )

    def cells(self) -> DataFrame:
        """Return the non-zero cells whose user and artist are in the same bicluster. The result is cached."""
        return self._cells

    @once
    def _cells(self) -> DataFrame:
        labeled_cells = materialize(
            lookup_join(self._matrix.cells, self._user_labels, ["userid"])
        )
        bicluster_cells = lookup_join(
            labeled_cells, self._artist_labels, ["artist_name", "bicluster"], "semi"
        )
        return materialize(
            bicluster_cells.select("bicluster", "userid", "artist_name", "play_count")
        )

    def stats(self, n_biclusters: int) -> DataFrame:
        """Compute member counts, plays and density per bicluster, including the first ``n_biclusters`` even if empty."""
        combined = union_by_name(
            [
                self.users.sparkSession.range(0, n_biclusters, 1, 1).selectExpr(
                    "int(id) AS bicluster"
                ),
                self.users,
                self.artists,
                self.cells().select("bicluster", "play_count"),
            ]
        )
        totals = combined.groupBy("bicluster").agg(
            F.expr("count(userid) AS n_users"),
            F.expr("count(artist_name) AS n_artists"),
            F.expr("coalesce(sum(play_count), 0) AS total_plays"),
            F.expr("count(play_count) AS n_cells"),
        )
        return totals.selectExpr(
            "* EXCEPT (n_cells)",
            "try_divide(total_plays, n_users) AS avg_plays_per_user",
            "try_divide(total_plays, n_artists) AS avg_plays_per_artist",
            "coalesce(try_divide(n_cells, double(n_users) * n_artists), 0) AS density",
        )

    def blocks(self) -> DataFrame:
        """Aggregate plays by user bicluster and artist bicluster, omitting pairs with no plays."""
        sides = {
            "user": ("userid", self.users),
            "artist": ("artist_name", self.artists),
        }
        cells = self._matrix.cells
        for side, (key, members) in sides.items():
            cells = lookup_join(
                cells,
                members.withColumnRenamed("bicluster", f"{side}_bicluster"),
                [key],
            )
        blocks = cells.groupBy("user_bicluster", "artist_bicluster").agg(
            F.sum("play_count").alias("plays"), F.count("*").alias("n_cells")
        )
        for side, (_, members) in sides.items():
            sizes = (
                members.groupBy("bicluster")
                .count()
                .toDF(f"{side}_bicluster", f"n_{side}s")
            )
            blocks = blocks.join(sizes, f"{side}_bicluster")
        return blocks.select(
            "user_bicluster",
            "artist_bicluster",
            "plays",
            (
                F.col("plays")
                / F.sum("plays").over(Window.partitionBy("user_bicluster"))
            ).alias("share"),
            (F.col("n_cells") / F.col("n_users") / F.col("n_artists")).alias("density"),
        )

    def top_artists(self, limit: int = TOP_ARTISTS_LIMIT) -> DataFrame:
        """Return each bicluster's top artists by plays from its own users. Unplayed artists are ranked with 0 plays."""
        ranked = top_n_per_group(
            self._artist_plays(self.cells()),
            ["bicluster"],
            [F.desc("plays"), "artist_name"],
            limit,
        )
        return ranked.select("bicluster", "rank", "artist_name", "plays")

    def unplayed_artists(self, limit: int = TOP_ARTISTS_LIMIT) -> DataFrame:
        """Return the top ``limit`` artists in each user's bicluster that the user has never played.

        If a user has played n of the bicluster's artists, only the top n + ``limit`` are candidates, so
        the cost scales with the number of non-zero cells rather than users times artists.
        """
        cells = self.cells()
        order_by = ["bicluster", F.desc("plays"), "artist_name"]
        ranking = materialize(
            with_running_total(self._artist_plays(cells), order_by, F.lit(1), "place")
        )
        played = lookup_join(
            cells, ranking.select("artist_name", "place"), ["artist_name"]
        )

        # Subtract 1 because the count includes the user's own row from self.users.
        depth = F.expr(f"count(*) - 1 + {limit} AS depth")
        search_depths = materialize(
            union_by_name([self.users, cells]).groupBy("userid", "bicluster").agg(depth)
        )
        start_ranks = ranking.groupBy("bicluster").agg(F.min("place").alias("top"))
        candidates = (
            lookup_join(search_depths, start_ranks, ["bicluster"])
            .selectExpr(
                "*", f"explode(sequence(top, top + depth - 1, {_STRIDE})) AS start"
            )
            .withColumn(
                "place",
                F.expr(
                    f"explode(sequence(start, least(start + {_STRIDE}, top + depth) - 1))"
                ),
            )
            .select("userid", "bicluster", "place")
        )
        top_unplayed = top_n_per_group(
            candidates.join(played, ["userid", "place"], "anti"),
            ["userid"],
            ["place"],
            limit,
        )
        recommendations = lookup_join(
            materialize(top_unplayed), ranking, ["bicluster", "place"]
        )
        return recommendations.select(
            "userid", "rank", "bicluster", "artist_name", "plays"
        )

    def member_profiles(self, top_artists: DataFrame) -> DataFrame:
        """Return each member's total and within-bicluster plays, and its ``top_rank`` in ``top_artists``."""
        cells = self.cells()
        aggregations = {
            "inside_plays": F.sum("play_count"),
            "inside_cells": F.count("*"),
        }

        def build_profiles(
            side: str, key: str, marginals: DataFrame, labels: DataFrame
        ) -> DataFrame:
            inside_totals = cells.groupBy(key).agg(
                *(expr.alias(name) for name, expr in aggregations.items())
            )
            members = (
                marginals.join(labels, key)
                .join(inside_totals, key, "left")
                .fillna(0, list(aggregations))
            )
            return members.withColumnRenamed(key, "name").withColumn(
                "side", F.lit(side)
            )

        ranks = top_artists.selectExpr("artist_name", "rank AS top_rank")
        ranked_labels = self._artist_labels.join(ranks, "artist_name", "left")
        profiles = [
            build_profiles("user", "userid", self._matrix.users, self._user_labels),
            build_profiles(
                "artist", "artist_name", self._matrix.artists, ranked_labels
            ),
        ]
        return union_by_name(profiles).select(
            "side", "name", "bicluster", "total_plays", *aggregations, "top_rank"
        )

    def _artist_plays(self, cells: DataFrame) -> DataFrame:
        combined = union_by_name([self.artists, cells.drop("userid")])
        return combined.groupBy("bicluster", "artist_name").agg(
            F.expr("coalesce(sum(play_count), 0) AS plays")
        )

    def heatmap_sample(self, seed: int, size: int = HEATMAP_SIZE) -> DataFrame:
        """Return a zero-filled grid of plays for randomly sampled members, with both axes ordered by bicluster."""

        def sample_axis(
            members: DataFrame, key: str, label_col: str, index_col: str
        ) -> DataFrame:
            sampled = draw(
                members.withColumnRenamed("bicluster", label_col), key, size, seed
            )
            return build_chart_axis(sampled, [label_col, key], size, index_col)

        users, artists = run_concurrently(
            self.users.sparkSession,
            lambda: sample_axis(self.users, "userid", "user_bicluster", "row_no"),
            lambda: sample_axis(
                self.artists, "artist_name", "artist_bicluster", "col_no"
            ),
        )
        return build_chart_grid(self._matrix, users, artists).select(
            "row_no",
            "col_no",
            "userid",
            "user_bicluster",
            "artist_name",
            "artist_bicluster",
            "play_count",
        )


def summarize_scores(stats: DataFrame) -> DataFrame:
    """Aggregate ``Biclusters.stats`` to one row. Means and coverage count only biclusters with both users and artists."""
    has_users_and_artists = "FILTER (WHERE n_users > 0 AND n_artists > 0)"
    has_users = "FILTER (WHERE n_users > 0)"
    return stats.selectExpr(
        "int(count_if(n_users > 0)) AS n_user_clusters",
        "int(count_if(n_artists > 0)) AS n_artist_clusters",
        "coalesce(max(bicluster) FILTER (WHERE n_users + n_artists > 0) + 1, 0) AS n_biclusters",
        f"coalesce(avg(density) {has_users_and_artists}, 0) AS avg_bicluster_density",
        f"coalesce(avg(double(n_users) * n_artists) {has_users_and_artists}, 0) AS avg_bicluster_size",
        f"coalesce(try_divide(sum(n_users) {has_users_and_artists}, sum(n_users)), 0) AS user_coverage",
        f"coalesce(try_divide(sum(n_artists) {has_users_and_artists}, sum(n_artists)), 0) AS artist_coverage",
        f"sort_array(collect_list(struct(bicluster AS cluster, n_users AS size)) {has_users}) AS user_cluster_sizes",
        f"stddev_pop(n_users) {has_users} / avg(n_users) {has_users} AS user_cluster_balance",
    )
