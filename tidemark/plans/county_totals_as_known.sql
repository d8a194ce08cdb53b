-- Merge the updates delivered up to each month's end anew and sum the result.
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(delivered_at)::TIMESTAMP), date_trunc('month', max(delivered_at)::TIMESTAMP),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM parcel_fact_updates
),
winners AS (
    SELECT m.month, u.parcel_dim_id, u.ofm_vintage, u.estimate_year, u.block_geoid,
           max({'r': u.revised_at, 'i': u.update_id, 'op': u.op, 'p': u.total_pop, 'u': u.housing_units, 'h': u.occupied_housing_units}) AS w
    FROM months m JOIN parcel_fact_updates u ON u.delivered_at::TIMESTAMP < m.month + INTERVAL 1 MONTH
    GROUP BY ALL
),
known AS (
    SELECT m.month, f.parcel_dim_id, f.ofm_vintage, f.estimate_year, f.total_pop, f.housing_units, f.occupied_housing_units
    FROM months m CROSS JOIN parcel_facts f
    WHERE NOT EXISTS (
        SELECT 1 FROM winners w
        WHERE w.month = m.month AND w.parcel_dim_id = f.parcel_dim_id AND w.ofm_vintage = f.ofm_vintage
          AND w.estimate_year = f.estimate_year AND w.block_geoid = f.block_geoid)
    UNION ALL
    SELECT month, parcel_dim_id, ofm_vintage, estimate_year, w.p, w.u, w.h FROM winners WHERE w.op = 'upsert'
)
SELECT k.month, k.ofm_vintage, k.estimate_year, d.county_name AS county,
       CASE WHEN count(k.total_pop) = count(*) THEN round_even(sum(k.total_pop), 0) + 0.0 END AS pop,
       CASE WHEN count(k.housing_units) = count(*) THEN round_even(sum(k.housing_units), 0) + 0.0 END AS hu,
       CASE WHEN count(k.occupied_housing_units) = count(*) THEN round_even(sum(k.occupied_housing_units), 0) + 0.0 END AS hh
FROM known k
LEFT JOIN parcel_dim d ON d.parcel_dim_id = k.parcel_dim_id AND d.base_year = CASE WHEN k.estimate_year < 2018 THEN 2014 ELSE 2018 END
GROUP BY ALL
