"""DuckDB reference queries for the evaluation jobs."""

from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.plans.features_sql import (
    FEATURE_VALUES,
    SCALED_VALUES,
    STANDARD_SCALED_FEATURES,
    USER_FEATURES,
)
from cohorts.plans.log_sql import FILTERED_LISTENS
from cohorts.plans.matrix_sql import PLAY_COUNTS
from cohorts.plans.models_sql import KMEANS_PREDICT

CLUSTER_LABELS = "SELECT userid, kmeans_cluster AS cluster FROM user_segments"

CLUSTER_SIZES = f"""
SELECT cluster, count(*) AS size, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM ({CLUSTER_LABELS})
GROUP BY cluster
"""

CLUSTER_CENTERS = f"""
SELECT cluster, feature, avg(standard) AS center, count(*) AS n_users
FROM ({SCALED_VALUES}) JOIN ({CLUSTER_LABELS}) USING (userid)
GROUP BY ALL
"""

CLUSTER_FEATURE_STATS = f"""
SELECT cluster, feature, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n
FROM (
    {FEATURE_VALUES}
    UNION ALL
    SELECT userid, unnest(['first_listen', 'last_listen']), unnest([epoch(first_listen), epoch(last_listen)])
    FROM ({USER_FEATURES})
) JOIN ({CLUSTER_LABELS}) USING (userid)
GROUP BY ALL
"""

DISCRIMINATIVE_FEATURES = f"""
WITH means AS (SELECT * FROM ({CLUSTER_FEATURE_STATS}) WHERE feature IN {NUMERIC_FEATURES}),
ranked AS (
    SELECT feature, var_samp(mean) AS variance, row_number() OVER (ORDER BY variance::FLOAT DESC, feature)::INT AS rank
    FROM means GROUP BY feature HAVING min(mean) < max(mean)
)
SELECT feature, cluster, rank, variance, mean FROM means JOIN ranked USING (feature) WHERE rank <= 10
"""

MEMBER_USERS = f"SELECT userid, bicluster FROM user_segments SEMI JOIN ({PLAY_COUNTS}) USING (userid)"

MEMBER_ARTISTS = f"SELECT artist_name, bicluster FROM artist_segments SEMI JOIN ({PLAY_COUNTS}) USING (artist_name)"

BICLUSTER_CELLS = f"""
SELECT bicluster, userid, artist_name, play_count
FROM ({PLAY_COUNTS}) JOIN user_segments USING (userid) JOIN artist_segments USING (artist_name, bicluster)
"""

BICLUSTER_STATS = f"""
SELECT * EXCLUDE (n_cells), total_plays / nullif(n_users, 0) AS avg_plays_per_user,
       total_plays / nullif(n_artists, 0) AS avg_plays_per_artist,
       coalesce(n_cells / nullif(n_users * n_artists, 0), 0) AS density
FROM (
    SELECT bicluster, coalesce(users, 0) AS n_users, coalesce(artists, 0) AS n_artists,
           coalesce(plays, 0)::BIGINT AS total_plays, n_cells
    FROM (VALUES (0), (1), (2), (3)) AS expected (bicluster)
    FULL JOIN (SELECT bicluster, count(*) AS users FROM ({MEMBER_USERS}) GROUP BY ALL) USING (bicluster)
    FULL JOIN (SELECT bicluster, count(*) AS artists FROM ({MEMBER_ARTISTS}) GROUP BY ALL) USING (bicluster)
    LEFT JOIN (
        SELECT bicluster, sum(play_count) AS plays, count(*) AS n_cells FROM ({BICLUSTER_CELLS}) GROUP BY ALL
    ) USING (bicluster)
)
"""

BICLUSTER_TOP_ARTISTS = f"""
SELECT bicluster, row_number() OVER (PARTITION BY bicluster ORDER BY plays DESC, artist_name)::INT AS rank,
       artist_name, plays
FROM (
    SELECT bicluster, artist_name, coalesce(sum(play_count), 0)::BIGINT AS plays
    FROM ({MEMBER_ARTISTS}) LEFT JOIN ({BICLUSTER_CELLS}) USING (bicluster, artist_name)
    GROUP BY ALL
)
QUALIFY rank <= 10
"""

BICLUSTER_BLOCKS = f"""
WITH users AS (SELECT *, count(*) OVER (PARTITION BY bicluster) AS members FROM ({MEMBER_USERS})),
artists AS (SELECT *, count(*) OVER (PARTITION BY bicluster) AS members FROM ({MEMBER_ARTISTS}))
SELECT users.bicluster AS user_bicluster, artists.bicluster AS artist_bicluster, sum(play_count)::BIGINT AS plays,
       plays / sum(plays) OVER (PARTITION BY users.bicluster) AS share,
       count(*) / any_value(users.members * artists.members) AS density
FROM ({PLAY_COUNTS}) JOIN users USING (userid) JOIN artists USING (artist_name)
GROUP BY users.bicluster, artists.bicluster
"""

LABEL_COVERAGE = f"""
WITH played AS (
    SELECT side, name, count(*) AS plays
    FROM (SELECT unnest(['user', 'artist']) AS side, unnest([userid, artist_name]) AS name FROM ({FILTERED_LISTENS}))
    GROUP BY ALL
),
labelled AS (
    SELECT 'user' AS side, userid AS name FROM user_segments UNION ALL SELECT 'artist', artist_name FROM artist_segments
)
SELECT side, name, 'unlabelled' AS problem, plays FROM played ANTI JOIN labelled USING (side, name)
UNION ALL
SELECT side, name, 'not_in_log', 0 FROM labelled ANTI JOIN played USING (side, name)
"""

SEGMENT_DRIFT = f"""
SELECT *, n_users / sum(n_users) OVER (PARTITION BY stored_cluster) AS share
FROM (
    SELECT coalesce(kmeans_cluster::TEXT, 'N/A') AS stored_cluster, coalesce(cluster::TEXT, 'N/A') AS predicted_cluster,
           count(*) AS n_users
    FROM user_segments FULL JOIN ({KMEANS_PREDICT}) USING (userid)
    GROUP BY ALL
)
"""


def pairwise_silhouette_sql(power: int, output_column: str) -> str:
    """Build SQL that computes the silhouette score from all pairwise distances raised to ``power``."""
    return f"""
WITH points AS (
    SELECT userid, cluster, [{", ".join(NUMERIC_FEATURES)}] AS vector
    FROM ({STANDARD_SCALED_FEATURES}) JOIN ({CLUSTER_LABELS}) USING (userid)
),
means AS (
    SELECT p.userid, p.cluster, q.cluster AS other,
           avg(pow(list_distance(p.vector, q.vector), {power})) FILTER (p.userid <> q.userid) AS distance
    FROM points AS p, points AS q
    GROUP BY ALL
),
scores AS (
    SELECT userid, cluster, min(distance) FILTER (other = cluster) AS a, min(distance) FILTER (other <> cluster) AS b
    FROM means
    GROUP BY ALL
)
SELECT count(*) AS n_users, count(DISTINCT cluster)::INT AS n_clusters,
       if(n_clusters BETWEEN 2 AND n_users - 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS {output_column}
FROM scores
"""


SILHOUETTE_EXACT = pairwise_silhouette_sql(1, "silhouette")

SILHOUETTE_SQUARED = pairwise_silhouette_sql(2, "squared_silhouette")

CLUSTER_SEPARATION = f"""
WITH centers AS (
    SELECT *, sum(center * n_users) OVER f / sum(n_users) OVER f AS overall
    FROM ({CLUSTER_CENTERS})
    WINDOW f AS (PARTITION BY feature)
),
gaps AS (
    SELECT userid, cluster, sum(pow(standard - center, 2)) AS squared
    FROM ({SCALED_VALUES}) JOIN ({CLUSTER_LABELS}) USING (userid) JOIN centers USING (cluster, feature)
    GROUP BY ALL
),
spreads AS (SELECT cluster, avg(sqrt(squared)) AS spread FROM gaps GROUP BY ALL),
shapes AS (SELECT * FROM centers JOIN spreads USING (cluster)),
ratios AS (
    SELECT p.cluster, coalesce(max(p.spread + q.spread) / nullif(sqrt(sum(pow(p.center - q.center, 2))), 0), 0) AS ratio
    FROM shapes AS p JOIN shapes AS q USING (feature)
    GROUP BY p.cluster, q.cluster
)
SELECT n AS n_users, k::INT AS n_clusters, inertia,
       if(k BETWEEN 2 AND n - 1, mean_ratio, NULL) AS davies_bouldin,
       if(k BETWEEN 2 AND n - 1, if(inertia = 0, 1, apart / (k - 1) / (inertia / (n - k))), NULL) AS calinski_harabasz
FROM (SELECT count(*) AS n, count(DISTINCT cluster) AS k, coalesce(sum(squared), 0) AS inertia FROM gaps),
     (SELECT avg(ratio) AS mean_ratio FROM (SELECT max(ratio) AS ratio FROM ratios GROUP BY cluster)),
     (SELECT sum(n_users * pow(center - overall, 2)) AS apart FROM centers)
"""

EVALUATE_BICLUSTERING = f"""
SELECT count(*) FILTER (n_users > 0)::INT AS n_user_clusters, count(*) FILTER (n_artists > 0)::INT AS n_artist_clusters,
       coalesce(max(bicluster + 1) FILTER (n_users > 0 OR n_artists > 0), 0) AS n_biclusters,
       coalesce(avg(density) FILTER (area > 0), 0) AS avg_bicluster_density,
       coalesce(avg(area) FILTER (area > 0), 0) AS avg_bicluster_size,
       coalesce(sum(n_users) FILTER (area > 0) / sum(n_users), 0) AS user_coverage,
       coalesce(sum(n_artists) FILTER (area > 0) / sum(n_artists), 0) AS artist_coverage,
       coalesce(list(struct_pack(cluster := bicluster, size := n_users) ORDER BY bicluster) FILTER (n_users > 0), [])
           AS user_cluster_sizes,
       stddev_pop(nullif(n_users, 0)) / avg(nullif(n_users, 0)) AS user_cluster_balance
FROM (SELECT *, n_users * n_artists AS area FROM ({BICLUSTER_STATS}))
"""

SEGMENTATION_AGREEMENT = """
WITH sizes AS (
    SELECT count(*) OVER () AS n, count(*) OVER (PARTITION BY kmeans_cluster) AS in_a,
           count(*) OVER (PARTITION BY bicluster) AS in_b,
           count(*) OVER (PARTITION BY kmeans_cluster, bicluster) AS in_both
    FROM user_segments
),
totals AS (
    SELECT count(*) AS n_users, sum(in_a - 1) / 2 AS a, sum(in_b - 1) / 2 AS b, sum(in_both - 1) / 2 AS shared,
           a * b / nullif(sum(n - 1) / 2, 0) AS expected,
           avg(ln(in_both * n / (in_a * in_b))) AS information, avg(ln(n / in_a) + ln(n / in_b)) / 2 AS entropy
    FROM sizes
)
SELECT n_users, coalesce((shared - expected) / nullif((a + b) / 2 - expected, 0), 1) AS adjusted_rand_index,
       coalesce(information / nullif(entropy, 0), 1) AS normalized_mutual_info
FROM totals
"""

MIGRATION_CROSSTAB = """
SELECT a AS kmeans_cluster, b AS bicluster,
       (
           SELECT count(*) FROM user_segments AS s
           WHERE a IN ('All', s.kmeans_cluster::TEXT) AND b IN ('All', s.bicluster::TEXT)
       ) AS n_users
FROM (SELECT kmeans_cluster::TEXT AS a FROM user_segments UNION SELECT 'All'),
     (SELECT bicluster::TEXT AS b FROM user_segments UNION SELECT 'All')
"""
