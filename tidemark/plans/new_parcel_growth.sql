-- Housing growth 2018-2023 per county and the part on parcels without a 2014 snapshot.
WITH p AS (
    SELECT f.estimate_year AS year, f.housing_units, d.county_name AS county,
           NOT EXISTS (SELECT 1 FROM parcel_dim o WHERE o.base_year = 2014 AND o.parcel_id = d.parcel_id) AS is_new
    FROM parcel_facts f JOIN parcel_dim d ON d.parcel_dim_id = f.parcel_dim_id AND d.base_year = 2018
    WHERE (f.ofm_vintage = 2020 AND f.estimate_year = 2018) OR (f.ofm_vintage = 2023 AND f.estimate_year = 2023)
),
s AS (
    SELECT county,
           CASE WHEN count(housing_units) FILTER (WHERE year = 2023) = count(*) FILTER (WHERE year = 2023)
                THEN sum(housing_units) FILTER (WHERE year = 2023) END AS hu23,
           CASE WHEN count(housing_units) FILTER (WHERE year = 2018) = count(*) FILTER (WHERE year = 2018)
                THEN sum(housing_units) FILTER (WHERE year = 2018) END AS hu18,
           CASE WHEN count(*) FILTER (WHERE year = 2023 AND is_new) = 0 THEN 0.0
                WHEN count(housing_units) FILTER (WHERE year = 2023 AND is_new) = count(*) FILTER (WHERE year = 2023 AND is_new)
                THEN sum(housing_units) FILTER (WHERE year = 2023 AND is_new) END AS new23,
           CASE WHEN count(*) FILTER (WHERE year = 2018 AND is_new) = 0 THEN 0.0
                WHEN count(housing_units) FILTER (WHERE year = 2018 AND is_new) = count(*) FILTER (WHERE year = 2018 AND is_new)
                THEN sum(housing_units) FILTER (WHERE year = 2018 AND is_new) END AS new18
    FROM p GROUP BY county
)
SELECT county, hu23 - hu18 AS hu_growth, new23 - new18 AS new_hu_growth,
       CASE WHEN hu23 - hu18 = 0 THEN (new23 - new18) * 'inf'::DOUBLE ELSE (new23 - new18) / (hu23 - hu18) END AS new_share
FROM s
