-- Persons per household by year, core county or region, and class or all.
WITH facts AS (
    SELECT parcel_dim_id, estimate_year AS year, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts
    WHERE estimate_year BETWEEN 2010 AND 2023
      AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020
                             WHEN estimate_year < 2023 THEN 2022
                             ELSE estimate_year END
),
p AS (
    SELECT f.*, d.county_name AS county, d.hct_station_area_vision_2050 AS hct
    FROM facts f
    LEFT JOIN parcel_dim d
      ON f.parcel_dim_id = d.parcel_dim_id
     AND d.base_year = CASE WHEN f.year >= 2018 THEN 2018 ELSE 2014 END
),
g AS (
    SELECT year, county AS geography, hct, total_pop, housing_units, occupied_housing_units FROM p
    WHERE county IN ('King', 'Kitsap', 'Pierce', 'Snohomish') AND hct IN ('in station area', 'not in station area')
    UNION ALL
    SELECT year, county, 'all', total_pop, housing_units, occupied_housing_units FROM p
    WHERE county IN ('King', 'Kitsap', 'Pierce', 'Snohomish')
    UNION ALL
    SELECT year, 'Region', hct, total_pop, housing_units, occupied_housing_units FROM p
    WHERE hct IN ('in station area', 'not in station area')
    UNION ALL
    SELECT year, 'Region', 'all', total_pop, housing_units, occupied_housing_units FROM p
),
s AS (
    SELECT year, geography, hct,
           CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END AS num,
           CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END AS den
    FROM g GROUP BY year, geography, hct
)
SELECT CAST(year AS INTEGER) AS year, geography, hct,
       CASE WHEN den = 0 THEN num * 'inf'::DOUBLE ELSE num / den END AS persons_per_household
FROM s
