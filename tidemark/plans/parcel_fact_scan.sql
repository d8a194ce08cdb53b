-- Facts of 2010-2023, each year from its chosen release, as stored.
SELECT parcel_dim_id, estimate_year, total_pop, housing_units, occupied_housing_units
FROM parcel_facts
WHERE estimate_year BETWEEN 2010 AND 2023
  AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020
                         WHEN estimate_year < 2023 THEN 2022
                         ELSE estimate_year END
