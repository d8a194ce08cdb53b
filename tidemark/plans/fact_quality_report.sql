-- Per vintage and year: missing keys and values, negatives, over-occupied rows and coverage.
SELECT ofm_vintage, estimate_year,
       count(*) AS rows,
       count(*) FILTER (WHERE parcel_dim_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE total_pop IS NULL) AS null_pop,
       count(*) FILTER (WHERE housing_units IS NULL) AS null_hu,
       count(*) FILTER (WHERE occupied_housing_units IS NULL) AS null_hh,
       count(*) FILTER (WHERE total_pop < 0 OR housing_units < 0 OR occupied_housing_units < 0) AS negative_rows,
       count(*) FILTER (WHERE occupied_housing_units > housing_units) AS over_occupied,
       CASE WHEN ofm_vintage = 2020 THEN estimate_year BETWEEN 2010 AND 2020
            WHEN ofm_vintage BETWEEN 2021 AND 2024 THEN estimate_year BETWEEN 2020 AND ofm_vintage
            ELSE false END AS in_coverage
FROM parcel_facts
GROUP BY ofm_vintage, estimate_year
