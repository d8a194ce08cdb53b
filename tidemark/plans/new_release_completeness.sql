-- Count for every county and day the keys delivered by then.
WITH expected AS (
    SELECT DISTINCT parcel_dim_id, block_geoid FROM parcel_facts
    WHERE ofm_vintage = 2024 AND estimate_year = 2024 AND parcel_dim_id IS NOT NULL
),
received AS (
    SELECT parcel_dim_id, block_geoid, min(delivered_at::TIMESTAMP)::DATE AS day FROM parcel_fact_updates
    WHERE ofm_vintage = 2025 AND estimate_year = 2025 AND op = 'upsert' GROUP BY ALL
),
keys AS (
    SELECT left(block_geoid, 5) AS county, e.k IS NOT NULL AS expected, r.day
    FROM (SELECT *, 1 AS k FROM expected) e FULL JOIN received r USING (parcel_dim_id, block_geoid)
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM received),
counties AS (SELECT county, count(*) FILTER (expected) AS expected FROM keys GROUP BY ALL)
SELECT *, CASE WHEN expected > 0 THEN received / expected END AS share
FROM (
    SELECT d.day, c.county, c.expected,
           (SELECT count(*) FROM keys k WHERE k.county = c.county AND k.expected AND k.day <= d.day) AS received,
           (SELECT count(*) FROM keys k WHERE k.county = c.county AND NOT k.expected AND k.day <= d.day) AS unexpected
    FROM counties c CROSS JOIN days d
)
