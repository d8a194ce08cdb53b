-- Sum the facts of every area level by itself.
WITH chosen AS (
    SELECT * FROM parcel_facts
    WHERE estimate_year BETWEEN 2010 AND 2023
      AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020 WHEN estimate_year <= 2022 THEN 2022 ELSE estimate_year END
),
levels AS (
    SELECT 'county' AS level, left(block_geoid, 5) AS geoid, * FROM chosen
    UNION ALL SELECT 'tract', left(block_geoid, 11), * FROM chosen
    UNION ALL SELECT 'block group', left(block_geoid, 12), * FROM chosen
    UNION ALL SELECT 'block', block_geoid, * FROM chosen
),
sums AS (
    SELECT level, geoid, estimate_year AS year,
           CASE WHEN count(total_pop) = count(*) THEN round_even(sum(total_pop), 0) + 0.0 END AS pop,
           CASE WHEN count(housing_units) = count(*) THEN round_even(sum(housing_units), 0) + 0.0 END AS hu,
           CASE WHEN count(occupied_housing_units) = count(*) THEN round_even(sum(occupied_housing_units), 0) + 0.0 END AS hh
    FROM levels GROUP BY ALL
)
SELECT s.*, s.pop - b.pop AS pop_chg, s.hu - b.hu AS hu_chg, s.hh - b.hh AS hh_chg
FROM sums s LEFT JOIN sums b ON b.level = s.level AND b.geoid = s.geoid AND b.year = s.year - 1
