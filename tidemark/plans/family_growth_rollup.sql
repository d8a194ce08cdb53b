-- Housing units per family in 2015 (2014 base) and 2020 (2018 base).
WITH RECURSIVE e AS (
    SELECT parcel_id AS a, parent_parcel_id AS b FROM parcel_lineage
    UNION SELECT parent_parcel_id, parcel_id FROM parcel_lineage
    UNION SELECT parcel_id, parcel_id FROM parcel_lineage
    UNION SELECT parent_parcel_id, parent_parcel_id FROM parcel_lineage
),
reach(node, other) AS (
    SELECT a, b FROM e
    UNION
    SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
),
fam AS (
    SELECT node AS parcel_id, min(other) AS family_id, count(DISTINCT other) AS family_size
    FROM reach GROUP BY node
),
s14 AS (SELECT DISTINCT parcel_dim_id, parcel_id FROM parcel_dim WHERE base_year = 2014),
s18 AS (SELECT DISTINCT parcel_dim_id, parcel_id FROM parcel_dim WHERE base_year = 2018),
u AS (
    SELECT s.parcel_id, 0 AS w, f.housing_units FROM parcel_facts f JOIN s14 s ON s.parcel_dim_id = f.parcel_dim_id
    WHERE f.ofm_vintage = 2020 AND f.estimate_year = 2015
    UNION ALL
    SELECT s.parcel_id, 1 AS w, f.housing_units FROM parcel_facts f JOIN s18 s ON s.parcel_dim_id = f.parcel_dim_id
    WHERE f.ofm_vintage = 2022 AND f.estimate_year = 2020
),
g AS (
    SELECT fam.family_id,
           coalesce(sum(u.housing_units) FILTER (WHERE u.w = 0), 0) AS hu_2015,
           coalesce(sum(u.housing_units) FILTER (WHERE u.w = 1), 0) AS hu_2020
    FROM (SELECT DISTINCT family_id FROM fam) fam0
    JOIN fam ON fam.family_id = fam0.family_id
    LEFT JOIN u ON u.parcel_id = fam.parcel_id
    GROUP BY fam.family_id
)
SELECT family_id, hu_2015, hu_2020, hu_2020 - hu_2015 AS growth FROM g
