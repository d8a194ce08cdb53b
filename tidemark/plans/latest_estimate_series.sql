-- Per core county and region and every estimated year, sums from the newest release covering it.
WITH latest AS (
    SELECT estimate_year, max(ofm_vintage) AS vintage FROM parcel_facts GROUP BY estimate_year
),
p AS (
    SELECT f.estimate_year AS year, l.vintage, f.total_pop, f.housing_units, f.occupied_housing_units, d.county_name AS county
    FROM parcel_facts f
    JOIN latest l ON l.estimate_year = f.estimate_year AND l.vintage = f.ofm_vintage
    LEFT JOIN parcel_dim d
      ON f.parcel_dim_id = d.parcel_dim_id AND d.base_year = CASE WHEN f.estimate_year >= 2018 THEN 2018 ELSE 2014 END
),
g AS (
    SELECT year, vintage, county AS geography, total_pop, housing_units, occupied_housing_units FROM p
    WHERE county IN ('King', 'Kitsap', 'Pierce', 'Snohomish')
    UNION ALL
    SELECT year, vintage, 'Region', total_pop, housing_units, occupied_housing_units FROM p
)
SELECT CAST(year AS INTEGER) AS year, geography, CAST(vintage AS INTEGER) AS vintage,
       round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh
FROM g GROUP BY year, geography, vintage
