-- Each chosen fact beside every snapshot row of its key and base year.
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
)
SELECT parcel_dim_id, CAST(year AS INTEGER) AS estimate_year, total_pop, housing_units, occupied_housing_units, county, hct
FROM p
