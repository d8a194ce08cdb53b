-- Winning upserts of the vintages that only the feed delivers.
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY parcel_dim_id, ofm_vintage, estimate_year, block_geoid
                                     ORDER BY revised_at DESC, update_id DESC) AS rn
        FROM parcel_fact_updates
    ) WHERE rn = 1
)
SELECT parcel_dim_id, ofm_vintage, estimate_year, block_geoid, total_pop, housing_units, occupied_housing_units
FROM w WHERE op = 'upsert' AND ofm_vintage NOT IN (SELECT DISTINCT ofm_vintage FROM parcel_facts)
