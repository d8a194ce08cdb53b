-- Yearly sums per regional geography value, with changes against the previous year.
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
s AS (
    SELECT year, class_value,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
    FROM p GROUP BY year, class_value
)
SELECT CAST(s.year AS INTEGER) AS year, s.class_value, s.pop, s.hu, s.hh,
       s.pop - b.pop AS pop_chg, s.hu - b.hu AS hu_chg, s.hh - b.hh AS hh_chg
FROM s LEFT JOIN s b ON b.year = s.year - 1 AND b.class_value IS NOT DISTINCT FROM s.class_value
