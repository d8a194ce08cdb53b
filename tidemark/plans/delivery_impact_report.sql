-- Sum the live and the fully merged facts separately and set them side by side.
WITH winners AS (
    SELECT parcel_dim_id, ofm_vintage, estimate_year, block_geoid,
           max({'r': revised_at, 'i': update_id, 'op': op, 'p': total_pop, 'u': housing_units, 'h': occupied_housing_units}) AS w
    FROM parcel_fact_updates GROUP BY ALL
),
sides AS (
    SELECT 'old' AS side, parcel_dim_id, ofm_vintage, estimate_year, total_pop, housing_units, occupied_housing_units FROM parcel_facts
    UNION ALL
    SELECT 'new', parcel_dim_id, ofm_vintage, estimate_year, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts f
    WHERE NOT EXISTS (
        SELECT 1 FROM winners w WHERE w.parcel_dim_id = f.parcel_dim_id AND w.ofm_vintage = f.ofm_vintage
          AND w.estimate_year = f.estimate_year AND w.block_geoid = f.block_geoid)
    UNION ALL
    SELECT 'new', parcel_dim_id, ofm_vintage, estimate_year, w.p, w.u, w.h FROM winners WHERE w.op = 'upsert'
),
joined AS (
    SELECT s.side, s.estimate_year AS year, d.county_name, d.hct_station_area_vision_2050 = 'in station area' AS inside,
           unnest([{'measure': 'pop', 'v': total_pop}, {'measure': 'hu', 'v': housing_units}, {'measure': 'hh', 'v': occupied_housing_units}], recursive := true)
    FROM sides s
    LEFT JOIN parcel_dim d ON d.parcel_dim_id = s.parcel_dim_id AND d.base_year = CASE WHEN s.estimate_year < 2018 THEN 2014 ELSE 2018 END
    WHERE s.estimate_year BETWEEN 2010 AND 2025
      AND s.ofm_vintage = CASE WHEN s.estimate_year < 2020 THEN 2020 WHEN s.estimate_year <= 2022 THEN 2022 ELSE s.estimate_year END
),
placed AS (
    SELECT county_name AS geography, * FROM joined WHERE county_name IN ('King', 'Kitsap', 'Pierce', 'Snohomish')
    UNION ALL SELECT 'Region', * FROM joined
),
sums AS (
    SELECT side, geography, year, measure,
           CASE WHEN count(v) = count(*) THEN round_even(sum(v), 0) + 0.0 END AS total,
           CASE WHEN count(*) FILTER (inside) > 0 AND count(v) FILTER (inside) = count(*) FILTER (inside)
                THEN round_even(sum(v) FILTER (inside), 0) + 0.0 END AS in_hct
    FROM placed GROUP BY ALL
)
SELECT geography, year, measure, o.total AS old_total, n.total AS new_total, n.total - o.total AS total_revision,
       o.in_hct AS old_in_hct, n.in_hct AS new_in_hct, n.in_hct - o.in_hct AS in_hct_revision
FROM (SELECT * FROM sums WHERE side = 'old') o
FULL JOIN (SELECT * FROM sums WHERE side = 'new') n USING (geography, year, measure)
