-- Round down, then raise the values with the largest lost fractions until the tract's rounded sum is met.
WITH clean AS (
    SELECT DISTINCT parcel_dim_id, ofm_vintage, estimate_year, block_geoid, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts
    WHERE parcel_dim_id IS NOT NULL AND total_pop IS NOT NULL AND housing_units IS NOT NULL AND occupied_housing_units IS NOT NULL
      AND CASE WHEN ofm_vintage = 2020 THEN estimate_year BETWEEN 2010 AND 2020
               WHEN ofm_vintage BETWEEN 2021 AND 2024 THEN estimate_year BETWEEN 2020 AND ofm_vintage
               ELSE false END
),
ranked AS (
    SELECT *, left(block_geoid, 11) AS tract,
           row_number() OVER (PARTITION BY ofm_vintage, estimate_year, left(block_geoid, 11) ORDER BY total_pop - floor(total_pop) DESC,
                              parcel_dim_id, block_geoid, total_pop, housing_units, occupied_housing_units) AS np,
           row_number() OVER (PARTITION BY ofm_vintage, estimate_year, left(block_geoid, 11) ORDER BY housing_units - floor(housing_units) DESC,
                              parcel_dim_id, block_geoid, total_pop, housing_units, occupied_housing_units) AS nu,
           row_number() OVER (PARTITION BY ofm_vintage, estimate_year, left(block_geoid, 11) ORDER BY occupied_housing_units - floor(occupied_housing_units) DESC,
                              parcel_dim_id, block_geoid, total_pop, housing_units, occupied_housing_units) AS nh
    FROM clean
),
targets AS (
    SELECT ofm_vintage, estimate_year, tract,
           round_even(sum(total_pop), 0) - sum(floor(total_pop)) AS rp,
           round_even(sum(housing_units), 0) - sum(floor(housing_units)) AS ru,
           round_even(sum(occupied_housing_units), 0) - sum(floor(occupied_housing_units)) AS rh
    FROM ranked GROUP BY ALL
)
SELECT parcel_dim_id, ofm_vintage, estimate_year, block_geoid,
       (floor(total_pop) + (np <= rp)::INT)::BIGINT AS total_pop,
       (floor(housing_units) + (nu <= ru)::INT)::BIGINT AS housing_units,
       (floor(occupied_housing_units) + (nh <= rh)::INT)::BIGINT AS occupied_housing_units
FROM ranked JOIN targets USING (ofm_vintage, estimate_year, tract)
