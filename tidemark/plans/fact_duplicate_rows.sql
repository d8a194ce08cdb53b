-- Per vintage and year: rows, distinct rows and keys occurring in more than one row.
WITH d AS (
    SELECT ofm_vintage, estimate_year, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM parcel_facts) GROUP BY ofm_vintage, estimate_year
),
k AS (
    SELECT ofm_vintage, estimate_year, count(*) FILTER (WHERE n > 1) AS repeated_keys, sum(n) AS rows
    FROM (SELECT ofm_vintage, estimate_year, parcel_dim_id, block_geoid, count(*) AS n
          FROM parcel_facts GROUP BY ALL)
    GROUP BY ofm_vintage, estimate_year
)
SELECT k.ofm_vintage, k.estimate_year, k.rows, d.distinct_rows, k.repeated_keys
FROM k JOIN d USING (ofm_vintage, estimate_year)
