-- Trace each 2018 parcel to the first 2014 parcels of its lineage paths.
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
)
SELECT parcel_id AS parcel_2018, parcel_id AS parcel_2014, 0 AS steps
FROM late WHERE parcel_id IN (SELECT parcel_id FROM early)
UNION ALL
SELECT l.parcel_id, f.parcel_2014, f.steps
FROM late l LEFT JOIN found f ON f.parcel_2018 = l.parcel_id
WHERE l.parcel_id NOT IN (SELECT parcel_id FROM early)
