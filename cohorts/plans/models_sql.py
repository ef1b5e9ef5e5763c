"""DuckDB SQL equivalents of the inference-only model jobs."""

from cohorts.plans.features_sql import FEATURE_VALUES

KMEANS_PREDICT = f"""
SELECT userid, cluster,
       sqrt(sum(pow(coalesce((value - scaler_mean) / nullif(scaler_scale, 0), 0) - center, 2))) AS distance
FROM ({FEATURE_VALUES})
JOIN (
    SELECT *, unnest(centers) AS center, (generate_subscripts(centers, 1) - 1)::INT AS cluster FROM saved_model
) USING (feature)
GROUP BY userid, cluster
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY distance, cluster) = 1
"""
