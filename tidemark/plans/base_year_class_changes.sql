-- Distinct 2014 and 2018 county and class pairs of a parcel that differ.
WITH c AS (
    SELECT DISTINCT parcel_id, base_year, county_name, hct_station_area_vision_2050 AS hct
    FROM parcel_dim WHERE base_year IN (2014, 2018)
)
SELECT DISTINCT a.parcel_id, a.county_name AS county_2014, b.county_name AS county_2018, a.hct AS hct_2014, b.hct AS hct_2018
FROM c a JOIN c b ON a.parcel_id = b.parcel_id AND a.base_year = 2014 AND b.base_year = 2018
WHERE a.county_name IS DISTINCT FROM b.county_name OR a.hct IS DISTINCT FROM b.hct
