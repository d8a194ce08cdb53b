-- Per county and jurisdiction of matched facts: measures, their station-area part and changes.
WITH facts AS (
    SELECT parcel_dim_id, estimate_year AS year, total_pop, housing_units, occupied_housing_units
    FROM parcel_facts
    WHERE estimate_year BETWEEN 2010 AND 2023
      AND ofm_vintage = CASE WHEN estimate_year < 2020 THEN 2020
                             WHEN estimate_year < 2023 THEN 2022
                             ELSE estimate_year END
),
p AS (
    SELECT f.*, d.county_name AS county, d.jurisdiction, d.hct_station_area_vision_2050 AS hct
    FROM facts f JOIN parcel_dim d
      ON f.parcel_dim_id = d.parcel_dim_id AND d.base_year = CASE WHEN f.year >= 2018 THEN 2018 ELSE 2014 END
),
s AS (
    SELECT year, county, jurisdiction,
           round_even(CASE WHEN count(total_pop) = count(*) THEN sum(total_pop) END, 0) AS pop,
           round_even(CASE WHEN count(housing_units) = count(*) THEN sum(housing_units) END, 0) AS hu,
           round_even(CASE WHEN count(occupied_housing_units) = count(*) THEN sum(occupied_housing_units) END, 0) AS hh,
           round_even(CASE WHEN count(*) FILTER (WHERE hct = 'in station area') > 0
                            AND count(total_pop) FILTER (WHERE hct = 'in station area') = count(*) FILTER (WHERE hct = 'in station area')
                           THEN sum(total_pop) FILTER (WHERE hct = 'in station area') END, 0) AS pop_in_hct,
           round_even(CASE WHEN count(*) FILTER (WHERE hct = 'in station area') > 0
                            AND count(housing_units) FILTER (WHERE hct = 'in station area') = count(*) FILTER (WHERE hct = 'in station area')
                           THEN sum(housing_units) FILTER (WHERE hct = 'in station area') END, 0) AS hu_in_hct,
           round_even(CASE WHEN count(*) FILTER (WHERE hct = 'in station area') > 0
                            AND count(occupied_housing_units) FILTER (WHERE hct = 'in station area') = count(*) FILTER (WHERE hct = 'in station area')
                           THEN sum(occupied_housing_units) FILTER (WHERE hct = 'in station area') END, 0) AS hh_in_hct
    FROM p GROUP BY year, county, jurisdiction
),
c AS (
    SELECT s.*,
           s.pop - b.pop AS pop_chg, s.pop_in_hct - b.pop_in_hct AS pop_in_hct_chg,
           s.hu - b.hu AS hu_chg, s.hu_in_hct - b.hu_in_hct AS hu_in_hct_chg,
           s.hh - b.hh AS hh_chg, s.hh_in_hct - b.hh_in_hct AS hh_in_hct_chg
    FROM s LEFT JOIN s b
      ON b.year = s.year - 1 AND b.county IS NOT DISTINCT FROM s.county AND b.jurisdiction = s.jurisdiction
)
SELECT CAST(year AS INTEGER) AS year, county, jurisdiction,
       pop, pop_in_hct, pop_chg, pop_in_hct_chg,
       CASE WHEN pop_chg = 0 THEN pop_in_hct_chg * 'inf'::DOUBLE ELSE pop_in_hct_chg / pop_chg END AS pop_in_hct_share_of_chg,
       hu, hu_in_hct, hu_chg, hu_in_hct_chg,
       CASE WHEN hu_chg = 0 THEN hu_in_hct_chg * 'inf'::DOUBLE ELSE hu_in_hct_chg / hu_chg END AS hu_in_hct_share_of_chg,
       hh, hh_in_hct, hh_chg, hh_in_hct_chg,
       CASE WHEN hh_chg = 0 THEN hh_in_hct_chg * 'inf'::DOUBLE ELSE hh_in_hct_chg / hh_chg END AS hh_in_hct_share_of_chg
FROM c
