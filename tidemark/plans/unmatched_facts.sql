-- Per year, facts without a snapshot row of their key and base year.
WITH facts AS (
    SELECT parcel_dim_id, estimate_year AS year, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts
    WHERE estimate_year BETWEEN 2010 AND 2023
      AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020
                             WHEN estimate_year < 2023 THEN 2022
                             ELSE estimate_year END
),
m AS (
    SELECT f.*, EXISTS (
        SELECT 1 FROM parcel_dim d
        WHERE d.parcel_dim_id = f.parcel_dim_id AND d.base_year = CASE WHEN f.year >= 2018 THEN 2018 ELSE 2014 END
    ) AS found
    FROM facts f
)
SELECT CAST(year AS INTEGER) AS year,
       count(*) AS fact_rows,
       count(*) FILTER (WHERE NOT found) AS unmatched_rows,
       count(*) FILTER (WHERE parcel_dim_id IS NULL) AS null_key_rows,
       count(DISTINCT parcel_dim_id) FILTER (WHERE NOT found) AS unmatched_keys,
       coalesce(sum(total_pop) FILTER (WHERE NOT found), 0) AS unmatched_pop
FROM m GROUP BY year
