-- Share every fact among the successors of its parcel by their homes in 2018.
WITH RECURSIVE
early AS (SELECT DISTINCT parcel_id FROM parcel_dim WHERE base_year = 2014),
late AS (SELECT DISTINCT parcel_id FROM parcel_dim WHERE base_year = 2018),
links AS (SELECT DISTINCT parcel_id, parent_parcel_id FROM parcel_lineage),
walk AS (
    SELECT parcel_id AS parcel_2018, parcel_id AS parcel, 0 AS steps
    FROM late WHERE parcel_id NOT IN (SELECT parcel_id FROM early)
    UNION
    SELECT w.parcel_2018, l.parent_parcel_id, w.steps + 1
    FROM walk w JOIN links l ON l.parcel_id = w.parcel
    WHERE w.parcel NOT IN (SELECT parcel_id FROM early) AND w.steps < 40
),
found AS (
    SELECT parcel_2018, parcel AS parcel_2014, min(steps) AS steps
    FROM walk WHERE parcel IN (SELECT parcel_id FROM early) GROUP BY ALL
),
crosswalk AS (
    SELECT parcel_id AS parcel_2018, parcel_id AS parcel_2014 FROM late WHERE parcel_id IN (SELECT parcel_id FROM early)
    UNION ALL SELECT parcel_2018, parcel_2014 FROM found
),
placed AS (
    SELECT p.parcel_id, f.estimate_year AS year, f.total_pop, f.housing_units, f.occupied_housing_units
    FROM parcel_facts f
    LEFT JOIN (SELECT DISTINCT parcel_dim_id, parcel_id FROM parcel_dim) p ON p.parcel_dim_id = f.parcel_dim_id
    WHERE f.ofm_vintage = 2020 AND f.estimate_year BETWEEN 2010 AND 2018
),
homes AS (SELECT parcel_id, greatest(coalesce(sum(housing_units), 0), 0) AS homes FROM placed WHERE year = 2018 GROUP BY ALL),
weights AS (
    SELECT c.parcel_2014, c.parcel_2018, coalesce(h.homes, 0) AS homes,
           sum(coalesce(h.homes, 0)) OVER (PARTITION BY c.parcel_2014) AS all_homes, count(*) OVER (PARTITION BY c.parcel_2014) AS n
    FROM crosswalk c LEFT JOIN homes h ON h.parcel_id = c.parcel_2018
),
shares AS (SELECT parcel_2014, parcel_2018, CASE WHEN all_homes > 0 THEN homes / all_homes ELSE 1 / n END AS share FROM weights)
SELECT s.parcel_2018 AS parcel_id, f.year,
       coalesce(sum(f.total_pop * coalesce(s.share, 1)), 0) AS pop,
       coalesce(sum(f.housing_units * coalesce(s.share, 1)), 0) AS hu,
       coalesce(sum(f.occupied_housing_units * coalesce(s.share, 1)), 0) AS hh
FROM placed f LEFT JOIN shares s ON s.parcel_2014 = f.parcel_id
WHERE f.year < 2018 GROUP BY ALL
