-- Look up each sum of one release and year by name.
WITH enriched AS (
    SELECT f.ofm_vintage AS v, f.estimate_year AS y, d.county_name AS county, d.hct_station_area_vision_2050 AS class,
           f.total_pop, f.housing_units, f.occupied_housing_units
    FROM parcel_facts f
    LEFT JOIN parcel_dim d ON d.parcel_dim_id = f.parcel_dim_id AND d.base_year = CASE WHEN f.estimate_year < 2018 THEN 2014 ELSE 2018 END
),
placed AS (
    SELECT county AS geography, * FROM enriched WHERE county IN ('King', 'Kitsap', 'Pierce', 'Snohomish')
    UNION ALL SELECT 'Region', * FROM enriched
),
classed AS (
    SELECT class AS hct, * FROM placed WHERE class IN ('in station area', 'not in station area')
    UNION ALL SELECT 'all', * FROM placed
),
s AS (
    SELECT v, y, geography, hct,
           CASE WHEN count(total_pop) = count(*) THEN round_even(sum(total_pop), 0) END AS pop,
           CASE WHEN count(housing_units) = count(*) THEN round_even(sum(housing_units), 0) END AS hu,
           CASE WHEN count(occupied_housing_units) = count(*) THEN round_even(sum(occupied_housing_units), 0) END AS hh
    FROM classed GROUP BY ALL
),
years AS (
    SELECT y, CASE WHEN y < 2020 THEN 2020 WHEN y <= 2022 THEN 2022 ELSE y END AS r,
           CASE WHEN y - 1 < 2020 THEN 2020 WHEN y - 1 <= 2022 THEN 2022 ELSE y - 1 END AS r_before,
           CASE WHEN y <= 2020 THEN 2020 WHEN y <= 2022 THEN 2022 ELSE y END AS w
    FROM generate_series(2011, 2023) t(y)
)
SELECT a.y AS year, a.geography, a.hct,
       a.pop - b.pop + 0.0 AS pop_chg, e.pop - c.pop + 0.0 AS pop_growth, (a.pop - b.pop) - (e.pop - c.pop) + 0.0 AS pop_revision,
       a.hu - b.hu + 0.0 AS hu_chg, e.hu - c.hu + 0.0 AS hu_growth, (a.hu - b.hu) - (e.hu - c.hu) + 0.0 AS hu_revision,
       a.hh - b.hh + 0.0 AS hh_chg, e.hh - c.hh + 0.0 AS hh_growth, (a.hh - b.hh) - (e.hh - c.hh) + 0.0 AS hh_revision
FROM years n
JOIN s a ON a.v = n.r AND a.y = n.y
LEFT JOIN s b ON b.v = n.r_before AND b.y = n.y - 1 AND b.geography = a.geography AND b.hct = a.hct
LEFT JOIN s e ON e.v = n.w AND e.y = n.y AND e.geography = a.geography AND e.hct = a.hct
LEFT JOIN s c ON c.v = n.w AND c.y = n.y - 1 AND c.geography = a.geography AND c.hct = a.hct
