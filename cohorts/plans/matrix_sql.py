"""DuckDB SQL equivalents of the matrix jobs."""

from cohorts.plans.log_sql import FILTERED_LISTENS

PLAY_COUNTS = f"""
SELECT userid, artist_name, count(*) AS play_count FROM ({FILTERED_LISTENS}) GROUP BY ALL
"""

PLAY_SHARES = f"""
SELECT userid, artist_name, play_count / sum(play_count) OVER (PARTITION BY userid) AS share FROM ({PLAY_COUNTS})
"""

ARTIST_INDEX = f"""
SELECT DISTINCT artist_name, (dense_rank() OVER (ORDER BY artist_name) - 1)::INT AS artist_index FROM ({PLAY_COUNTS})
"""

USER_ARTIST_VECTORS = f"""
WITH numbering AS ({ARTIST_INDEX})
SELECT userid, (SELECT count(*)::INT FROM numbering) AS size,
       list(artist_index ORDER BY artist_index) AS indices, list(play_count ORDER BY artist_index) AS play_counts
FROM ({PLAY_COUNTS}) JOIN numbering USING (artist_name)
GROUP BY userid
"""

TOP_ARTIST_MATRIX = f"""
WITH cells AS ({PLAY_COUNTS}),
ranks AS (
    SELECT artist_name, row_number() OVER (ORDER BY sum(play_count) DESC, artist_name) AS rank
    FROM cells GROUP BY artist_name
)
SELECT userid, {", ".join(f"sum(if(rank = {n}, play_count, 0))::BIGINT AS artist_{n:02d}" for n in range(1, 11))}
FROM cells JOIN ranks USING (artist_name)
GROUP BY userid
"""

MATRIX_SPARSITY = f"""
SELECT count(DISTINCT userid) AS n_users, count(DISTINCT artist_name) AS n_artists, count(*) AS nonzero_cells,
       1 - nonzero_cells / nullif(n_users * n_artists, 0) AS sparsity
FROM ({PLAY_COUNTS})
"""

SPARSITY_BLOCK = f"""
WITH cells AS (
    SELECT *, (dense_rank() OVER (ORDER BY userid) - 1)::INT AS row_no,
           (dense_rank() OVER (ORDER BY artist_name) - 1)::INT AS col_no
    FROM ({PLAY_COUNTS})
),
grid AS (
    SELECT * FROM (SELECT DISTINCT row_no, userid FROM cells WHERE row_no < 100),
                  (SELECT DISTINCT col_no, artist_name FROM cells WHERE col_no < 100)
)
SELECT row_no, col_no, userid, artist_name, play_count IS NOT NULL AS played FROM grid NATURAL LEFT JOIN cells
"""

TOP_ARTISTS_PER_USER = f"""
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY play_count DESC, artist_name)::INT AS rank,
       artist_name, play_count
FROM ({PLAY_COUNTS})
QUALIFY rank <= 10
"""
