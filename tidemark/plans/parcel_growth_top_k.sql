-- The 100 parcels with the largest housing-unit growth between 2018 and 2023.
WITH snap AS (
    SELECT DISTINCT parcel_dim_id, parcel_id, county_name FROM parcel_dim WHERE base_year = 2018
),
p AS (
    SELECT s.parcel_id, s.county_name, f.estimate_year AS year, f.housing_units
    FROM parcel_facts f JOIN snap s ON s.parcel_dim_id = f.parcel_dim_id
    WHERE (f.ofm_vintage = 2020 AND f.estimate_year = 2018) OR (f.ofm_vintage = 2023 AND f.estimate_year = 2023)
),
s AS (
    SELECT parcel_id, max(county_name) AS county,
           CASE WHEN count(*) FILTER (WHERE year = 2018) > 0
                 AND count(housing_units) FILTER (WHERE year = 2018) = count(*) FILTER (WHERE year = 2018)
                THEN sum(housing_units) FILTER (WHERE year = 2018) END AS hu_2018,
           CASE WHEN count(*) FILTER (WHERE year = 2023) > 0
                 AND count(housing_units) FILTER (WHERE year = 2023) = count(*) FILTER (WHERE year = 2023)
                THEN sum(housing_units) FILTER (WHERE year = 2023) END AS hu_2023
    FROM p GROUP BY parcel_id
),
r AS (
    SELECT parcel_id, county, hu_2018, hu_2023, hu_2023 - hu_2018 AS growth,
           row_number() OVER (ORDER BY hu_2023 - hu_2018 DESC, parcel_id) AS rank
    FROM s WHERE hu_2018 IS NOT NULL AND hu_2023 IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, parcel_id, county, hu_2018, hu_2023, growth FROM r WHERE rank <= 100
