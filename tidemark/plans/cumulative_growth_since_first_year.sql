-- Growth since 2010 per core county and region, from the rounded growth report.
WITH t AS (
    SELECT * FROM (
WITH facts AS (
    SELECT parcel_dim_id, estimate_year AS year, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts
    WHERE estimate_year BETWEEN 2010 AND 2023
      AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020
                             WHEN estimate_year < 2023 THEN 2022
                             ELSE estimate_year END
),
dim AS (
    SELECT parcel_dim_id, base_year, county_name AS county, hct_station_area_vision_2050 AS hct
    FROM parcel_dim
    WHERE base_year IN (2014, 2018)
),
p AS (
    SELECT f.*, d.county, d.hct
    FROM facts f
    LEFT JOIN dim d
      ON f.parcel_dim_id = d.parcel_dim_id
     AND d.base_year = CASE WHEN f.year >= 2018 THEN 2018 ELSE 2014 END
),
region_cls AS (
    SELECT year, hct,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
    FROM p GROUP BY year, hct
),
region_all AS (
    SELECT year,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
    FROM p GROUP BY year
),
county_cls AS (
    SELECT year, county, hct,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
    FROM p GROUP BY year, county, hct
),
county_all AS (
    SELECT year, county,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
    FROM p GROUP BY year, county
),
region AS (
    SELECT a.year, 1 AS is_region, CAST(NULL AS VARCHAR) AS county,
           a.pop, i.pop AS pop_in_hct, o.pop AS pop_out_hct,
           a.hu, i.hu AS hu_in_hct, o.hu AS hu_out_hct,
           a.hh, i.hh AS hh_in_hct, o.hh AS hh_out_hct
    FROM region_all a
    LEFT JOIN region_cls i ON i.year = a.year AND i.hct = 'in station area'
    LEFT JOIN region_cls o ON o.year = a.year AND o.hct = 'not in station area'
),
county AS (
    SELECT a.year, 0 AS is_region, a.county,
           a.pop, i.pop AS pop_in_hct, o.pop AS pop_out_hct,
           a.hu, i.hu AS hu_in_hct, o.hu AS hu_out_hct,
           a.hh, i.hh AS hh_in_hct, o.hh AS hh_out_hct
    FROM county_all a
    LEFT JOIN county_cls i ON i.year = a.year AND i.county IS NOT DISTINCT FROM a.county AND i.hct = 'in station area'
    LEFT JOIN county_cls o ON o.year = a.year AND o.county IS NOT DISTINCT FROM a.county AND o.hct = 'not in station area'
),
stacked AS (
    SELECT * FROM region UNION ALL SELECT * FROM county
),
chg AS (
    SELECT *,
           round_even(pop - lag(pop) OVER w, 0) AS pop_chg,
           round_even(pop_in_hct - lag(pop_in_hct) OVER w, 0) AS pop_in_hct_chg,
           round_even(pop_out_hct - lag(pop_out_hct) OVER w, 0) AS pop_out_hct_chg,
           round_even(hu - lag(hu) OVER w, 0) AS hu_chg,
           round_even(hu_in_hct - lag(hu_in_hct) OVER w, 0) AS hu_in_hct_chg,
           round_even(hu_out_hct - lag(hu_out_hct) OVER w, 0) AS hu_out_hct_chg,
           round_even(hh - lag(hh) OVER w, 0) AS hh_chg,
           round_even(hh_in_hct - lag(hh_in_hct) OVER w, 0) AS hh_in_hct_chg,
           round_even(hh_out_hct - lag(hh_out_hct) OVER w, 0) AS hh_out_hct_chg
    FROM stacked
    WINDOW w AS (PARTITION BY is_region, county ORDER BY year)
)
SELECT CAST(year AS INTEGER) AS year,
       CASE WHEN is_region = 1 THEN 'Region'
            WHEN county IN ('King', 'Kitsap', 'Pierce', 'Snohomish') THEN county END AS geography,
       pop, pop_in_hct, pop_out_hct, pop_chg,
       pop_in_hct_chg, CASE WHEN pop_chg = 0 THEN pop_in_hct_chg * 'inf'::DOUBLE ELSE pop_in_hct_chg / pop_chg END AS pop_in_hct_per,
       pop_out_hct_chg, CASE WHEN pop_chg = 0 THEN pop_out_hct_chg * 'inf'::DOUBLE ELSE pop_out_hct_chg / pop_chg END AS pop_out_hct_per,
       hu, hu_in_hct, hu_out_hct, hu_chg,
       hu_in_hct_chg, CASE WHEN hu_chg = 0 THEN hu_in_hct_chg * 'inf'::DOUBLE ELSE hu_in_hct_chg / hu_chg END AS hu_in_hct_per,
       hu_out_hct_chg, CASE WHEN hu_chg = 0 THEN hu_out_hct_chg * 'inf'::DOUBLE ELSE hu_out_hct_chg / hu_chg END AS hu_out_hct_per,
       hh, hh_in_hct, hh_out_hct, hh_chg,
       hh_in_hct_chg, CASE WHEN hh_chg = 0 THEN hh_in_hct_chg * 'inf'::DOUBLE ELSE hh_in_hct_chg / hh_chg END AS hh_in_hct_per,
       hh_out_hct_chg, CASE WHEN hh_chg = 0 THEN hh_out_hct_chg * 'inf'::DOUBLE ELSE hh_out_hct_chg / hh_chg END AS hh_out_hct_per
FROM chg
    ) x WHERE geography IN ('King', 'Kitsap', 'Pierce', 'Snohomish', 'Region')
)
SELECT t.year, t.geography,
       t.pop - b.pop AS pop_since, t.hu - b.hu AS hu_since, t.hh - b.hh AS hh_since
FROM t LEFT JOIN (SELECT * FROM t WHERE year = 2010) b ON b.geography = t.geography
