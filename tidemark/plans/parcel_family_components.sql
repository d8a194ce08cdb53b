-- Families as the transitive closure of lineage links in both directions.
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
)
SELECT parcel_id, family_id, family_size FROM fam
