-- One row per delivered update; copies of an update are identical.
SELECT DISTINCT * FROM parcel_fact_updates
