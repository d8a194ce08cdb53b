-- Distinct delivered revisions per day of revision time, vintage and operation.
SELECT CAST(revised_at AS DATE) AS day, ofm_vintage, op,
       count(DISTINCT update_id) AS records,
       count(DISTINCT update_id) FILTER (WHERE delivered_at > revised_at + INTERVAL 24 HOURS) AS late_records
FROM parcel_fact_updates
GROUP BY ALL
