"""DuckDB SQL for the queries whose whole result it can state. Tests compare the queries with it."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
described AS (
    SELECT page_id, strlen(html) AS payload_bytes, unhex(sha1(html))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY html) AS response
    FROM payloads)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]
            FOR place IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM described
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
