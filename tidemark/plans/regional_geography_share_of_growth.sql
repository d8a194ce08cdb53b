-- Each regional geography class's yearly change over the region's yearly change.
WITH facts AS (
    SELECT parcel_dim_id, estimate_year AS year, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts
    WHERE estimate_year BETWEEN 2010 AND 2023
      AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020
                             WHEN estimate_year < 2023 THEN 2022
                             ELSE estimate_year END
),
p AS (
    SELECT f.*, d.regional_geography AS class_value
    FROM facts f LEFT JOIN parcel_dim d
      ON f.parcel_dim_id = d.parcel_dim_id AND d.base_year = CASE WHEN f.year >= 2018 THEN 2018 ELSE 2014 END
),
c AS (SELECT year, class_value, round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh FROM p GROUP BY year, class_value),
r AS (SELECT year, round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh FROM p GROUP BY year),
cc AS (
    SELECT c.year, c.class_value, c.pop - b.pop AS pop_chg, c.hu - b.hu AS hu_chg, c.hh - b.hh AS hh_chg
    FROM c LEFT JOIN c b ON b.year = c.year - 1 AND b.class_value IS NOT DISTINCT FROM c.class_value
),
rc AS (
    SELECT r.year, r.pop - b.pop AS pop_chg, r.hu - b.hu AS hu_chg, r.hh - b.hh AS hh_chg
    FROM r LEFT JOIN r b ON b.year = r.year - 1
)
SELECT cc.year, cc.class_value,
       CASE WHEN rc.pop_chg = 0 THEN cc.pop_chg * 'inf'::DOUBLE ELSE cc.pop_chg / rc.pop_chg END AS pop_share,
       CASE WHEN rc.hu_chg = 0 THEN cc.hu_chg * 'inf'::DOUBLE ELSE cc.hu_chg / rc.hu_chg END AS hu_share,
       CASE WHEN rc.hh_chg = 0 THEN cc.hh_chg * 'inf'::DOUBLE ELSE cc.hh_chg / rc.hh_chg END AS hh_share
FROM cc JOIN rc ON rc.year = cc.year
