"""DuckDB SQL equivalents of the feature jobs."""

from cohorts.operators.features import NUMERIC_FEATURES
from cohorts.plans.log_sql import FILTERED_LISTENS

LISTENING_FEATURES = f"""
SELECT userid, count(*) AS total_plays,
       count(DISTINCT artist_name) AS unique_artists, count(DISTINCT track_name) AS unique_tracks,
       unique_artists / total_plays AS artist_diversity, unique_tracks / total_plays AS track_diversity,
       (epoch_us(max(played_at)) - epoch_us(min(played_at))) // 86400000000 AS listening_span_days,
       min(played_at) AS first_listen, max(played_at) AS last_listen,
       total_plays / (listening_span_days + 1) AS plays_per_day,
       max(artist_plays) / total_plays AS top_artist_concentration
FROM (SELECT *, count(*) OVER (PARTITION BY userid, artist_name) AS artist_plays FROM ({FILTERED_LISTENS}))
GROUP BY userid
"""

USER_FEATURES = f"""
SELECT listening.*, coalesce(known_age, median(known_age) OVER ()) AS age,
       coalesce(gender = 'm', false)::INT AS is_male, coalesce(gender = 'f', false)::INT AS is_female
FROM ({LISTENING_FEATURES}) AS listening
LEFT JOIN (SELECT DISTINCT userid, gender, if(isnan(age), NULL, age) AS known_age FROM profiles) USING (userid)
"""

FEATURE_VALUES = f"""
SELECT userid, unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
FROM ({USER_FEATURES})
"""

SCALED_VALUES = f"""
SELECT userid, feature,
       if(min(value) OVER f < max(value) OVER f, (value - avg(value) OVER f) / stddev_pop(value) OVER f, 0) AS standard,
       coalesce((value - min(value) OVER f) / nullif(max(value) OVER f - min(value) OVER f, 0), 0) AS minmax
FROM ({FEATURE_VALUES})
WINDOW f AS (PARTITION BY feature)
"""

STANDARD_SCALED_FEATURES = f"""
SELECT * FROM ({SCALED_VALUES}) PIVOT (first(standard) FOR feature IN {NUMERIC_FEATURES} GROUP BY userid)
"""

MINMAX_SCALED_FEATURES = f"""
SELECT * FROM ({SCALED_VALUES}) PIVOT (first(minmax) FOR feature IN {NUMERIC_FEATURES} GROUP BY userid)
"""

FEATURE_SUMMARY = f"""
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature) LEFT JOIN ({FEATURE_VALUES}) USING (feature)
GROUP BY feature
"""

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature),
measured AS ({FEATURE_VALUES}),
defined AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS correlation
    FROM measured AS a JOIN measured AS b USING (userid)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT * FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names AS a, names AS b)
NATURAL LEFT JOIN defined
"""

BEHAVIOR_GROUPS = f"""
WITH listening AS ({LISTENING_FEATURES}),
sorted AS (SELECT list_sort(list(total_plays)) AS p, list_sort(list(artist_diversity)) AS d FROM listening),
places AS (
    SELECT *, percent * (len(p) - 1) // 100 + 1 AS below, percent * (len(p) - 1) % 100 / 100 AS part,
           below + (part > 0)::INT AS above
    FROM sorted, (VALUES (33), (66)) AS wanted (percent)
),
cuts AS (
    SELECT list(p[below] + (p[above] - p[below]) * part ORDER BY percent) AS plays,
           list(d[below] + (d[above] - d[below]) * part ORDER BY percent) AS diversity
    FROM places
)
SELECT userid, total_plays, artist_diversity,
       CASE WHEN total_plays >= plays[2] AND artist_diversity >= diversity[2] THEN 'Power Explorers'
            WHEN total_plays >= plays[2] AND artist_diversity <= diversity[1] THEN 'Power Focused'
            WHEN total_plays <= plays[1] AND artist_diversity >= diversity[2] THEN 'Casual Explorers'
            WHEN total_plays <= plays[1] AND artist_diversity <= diversity[1] THEN 'Casual Focused'
            ELSE 'Balanced Listeners' END AS behavior_group
FROM listening, cuts
"""

BEHAVIOR_GROUP_SUMMARY = f"""
WITH grouped AS ({BEHAVIOR_GROUPS}), measured AS ({LISTENING_FEATURES})
SELECT behavior_group, count(*) AS n_users, avg(total_plays) AS avg_total_plays,
       avg(unique_artists) AS avg_unique_artists, avg(artist_diversity) AS avg_artist_diversity
FROM grouped NATURAL JOIN measured
GROUP BY behavior_group
"""
