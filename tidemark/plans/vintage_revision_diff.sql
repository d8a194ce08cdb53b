-- County population per year and vintage, revised against the next lower vintage having that year.
WITH p AS (
    SELECT f.estimate_year, f.ofm_vintage, f.total_pop, d.county_name AS county
    FROM parcel_facts f LEFT JOIN parcel_dim d
      ON f.parcel_dim_id = d.parcel_dim_id AND d.base_year = CASE WHEN f.estimate_year >= 2018 THEN 2018 ELSE 2014 END
),
s AS (
    SELECT estimate_year, county, ofm_vintage,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop
    FROM p GROUP BY estimate_year, county, ofm_vintage
),
v AS (
    SELECT estimate_year, ofm_vintage,
           (SELECT max(b.ofm_vintage) FROM parcel_facts b
             WHERE b.estimate_year = a.estimate_year AND b.ofm_vintage < a.ofm_vintage) AS prev
    FROM (SELECT DISTINCT estimate_year, ofm_vintage FROM parcel_facts) a
)
SELECT s.estimate_year, s.county, s.ofm_vintage, s.pop, s.pop - o.pop AS revision
FROM s
JOIN v ON v.estimate_year = s.estimate_year AND v.ofm_vintage = s.ofm_vintage
LEFT JOIN s o ON o.estimate_year = s.estimate_year AND o.county IS NOT DISTINCT FROM s.county AND o.ofm_vintage = v.prev
