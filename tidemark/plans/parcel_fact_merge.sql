-- Facts after the feed: keys with an update carry the winning upsert or vanish on a delete.
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY parcel_dim_id, ofm_vintage, estimate_year, block_geoid
                                     ORDER BY revised_at DESC, update_id DESC) AS rn
        FROM parcel_fact_updates
    ) WHERE rn = 1
)
SELECT f.* FROM parcel_facts f
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.parcel_dim_id = f.parcel_dim_id AND w.ofm_vintage = f.ofm_vintage
                  AND w.estimate_year = f.estimate_year AND w.block_geoid = f.block_geoid)
UNION ALL
SELECT parcel_dim_id, ofm_vintage, estimate_year, block_geoid, total_pop, housing_units, occupied_housing_units
FROM w WHERE op = 'upsert'
