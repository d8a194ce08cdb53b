-- Parcel and base-year pairs with more than one snapshot row.
SELECT parcel_id, base_year, count(*) AS rows, count(DISTINCT parcel_dim_id) AS dim_ids,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM parcel_dim x
                              WHERE x.parcel_id = d.parcel_id AND x.base_year = d.base_year)) AS distinct_rows
FROM parcel_dim d
GROUP BY parcel_id, base_year
HAVING count(*) > 1
