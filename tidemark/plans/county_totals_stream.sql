-- Totals per estimate year and county of the winning 2025 upserts.
WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY parcel_dim_id, ofm_vintage, estimate_year, block_geoid
                                     ORDER BY revised_at DESC, update_id DESC) AS rn
        FROM parcel_fact_updates WHERE ofm_vintage = 2025
    ) WHERE rn = 1 AND op = 'upsert'
)
SELECT w.estimate_year, d.county_name AS county,
       sum(w.total_pop) AS pop, sum(w.housing_units) AS hu, sum(w.occupied_housing_units) AS hh,
       count(DISTINCT w.parcel_dim_id) AS parcels
FROM w LEFT JOIN parcel_dim d ON d.parcel_dim_id = w.parcel_dim_id AND d.base_year = 2018
GROUP BY w.estimate_year, d.county_name
