-- County by class spread into inside and outside columns.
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
cbc AS (
    SELECT year, county, hct,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
       round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
       round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
    FROM p GROUP BY year, county, hct
)
SELECT CAST(year AS INTEGER) AS year, county,
       max(CASE WHEN hct = 'in station area' THEN pop END) AS pop_in_hct,
       max(CASE WHEN hct = 'not in station area' THEN pop END) AS pop_out_hct,
       max(CASE WHEN hct = 'in station area' THEN hu END) AS hu_in_hct,
       max(CASE WHEN hct = 'not in station area' THEN hu END) AS hu_out_hct,
       max(CASE WHEN hct = 'in station area' THEN hh END) AS hh_in_hct,
       max(CASE WHEN hct = 'not in station area' THEN hh END) AS hh_out_hct
FROM cbc GROUP BY year, county
