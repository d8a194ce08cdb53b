-- An update has a time of its own if none delivered before it, or together with it, is better.
WITH u AS (SELECT DISTINCT * FROM parcel_fact_updates),
winning AS (
    SELECT * FROM u WHERE NOT EXISTS (
        SELECT 1 FROM u b
        WHERE b.parcel_dim_id = u.parcel_dim_id AND b.ofm_vintage = u.ofm_vintage AND b.estimate_year = u.estimate_year
          AND b.block_geoid = u.block_geoid AND b.delivered_at <= u.delivered_at
          AND (b.revised_at > u.revised_at OR (b.revised_at = u.revised_at AND b.update_id > u.update_id)))
),
spans AS (
    SELECT *, lead(delivered_at) OVER (PARTITION BY parcel_dim_id, ofm_vintage, estimate_year, block_geoid ORDER BY delivered_at) AS valid_to
    FROM winning
),
firsts AS (
    SELECT parcel_dim_id, ofm_vintage, estimate_year, block_geoid, min(delivered_at) AS valid_to FROM u GROUP BY ALL
)
SELECT parcel_dim_id, ofm_vintage, estimate_year, block_geoid, total_pop, housing_units, occupied_housing_units,
       update_id, delivered_at AS valid_from, valid_to
FROM spans WHERE op = 'upsert'
UNION ALL
SELECT f.parcel_dim_id, f.ofm_vintage, f.estimate_year, f.block_geoid, f.total_pop, f.housing_units, f.occupied_housing_units,
       NULL, NULL, t.valid_to
FROM parcel_facts f
LEFT JOIN firsts t ON t.parcel_dim_id = f.parcel_dim_id AND t.ofm_vintage = f.ofm_vintage AND t.estimate_year = f.estimate_year
  AND t.block_geoid = f.block_geoid
