-- Clean fact rows, each distinct row once.
SELECT DISTINCT *
FROM parcel_facts
WHERE parcel_dim_id IS NOT NULL
  AND total_pop IS NOT NULL AND housing_units IS NOT NULL AND occupied_housing_units IS NOT NULL
  AND CASE WHEN ofm_vintage = 2020 THEN estimate_year BETWEEN 2010 AND 2020
           WHEN ofm_vintage BETWEEN 2021 AND 2024 THEN estimate_year BETWEEN 2020 AND ofm_vintage
           ELSE false END
