-- Compare the sites of each year with those of the year before, release by release.
WITH RECURSIVE
e AS (
    SELECT parcel_id AS a, parent_parcel_id AS b FROM parcel_lineage
    UNION SELECT parent_parcel_id, parcel_id FROM parcel_lineage
),
reach(node, other) AS (
    SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
),
families AS (SELECT node AS parcel_id, min(other) AS family_id FROM reach GROUP BY node),
once AS (
    SELECT parcel_dim_id, ofm_vintage AS v, estimate_year AS y, block_geoid, max(housing_units) AS hu
    FROM parcel_facts GROUP BY ALL
),
units AS (
    SELECT o.v, o.y, coalesce(f.family_id, p.parcel_id) AS site, left(o.block_geoid, 5) AS county,
           sum(o.hu) AS hu, count(*) FILTER (o.hu IS NULL) AS missing
    FROM once o
    JOIN (SELECT DISTINCT parcel_dim_id, parcel_id FROM parcel_dim) p ON p.parcel_dim_id = o.parcel_dim_id
    LEFT JOIN families f ON f.parcel_id = p.parcel_id
    GROUP BY ALL
),
years AS (SELECT y, CASE WHEN y <= 2020 THEN 2020 WHEN y <= 2022 THEN 2022 ELSE y END AS w FROM generate_series(2011, 2023) t(y)),
sides AS (
    SELECT n.y AS year, u.county, u.site, u.hu, u.missing FROM years n JOIN units u ON u.v = n.w AND u.y = n.y
    UNION ALL
    SELECT n.y, u.county, u.site, -u.hu, u.missing FROM years n JOIN units u ON u.v = n.w AND u.y = n.y - 1
),
changes AS (SELECT year, county, site, coalesce(sum(hu), 0) AS change, sum(missing) AS missing FROM sides GROUP BY ALL)
SELECT year, county,
       coalesce(sum(change) FILTER (missing = 0 AND change > 0), 0) + 0.0 AS units_added,
       coalesce(-sum(change) FILTER (missing = 0 AND change < 0), 0) + 0.0 AS units_removed,
       coalesce(sum(change) FILTER (missing = 0), 0) + 0.0 AS net_change,
       count(*) FILTER (missing > 0) AS sites_unknown
FROM changes GROUP BY ALL
