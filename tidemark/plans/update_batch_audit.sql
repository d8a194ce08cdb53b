-- Per delivery batch: size, records, deletes, lateness and delivery span.
SELECT batch_id,
       count(*) AS rows,
       count(DISTINCT update_id) AS records,
       count(DISTINCT update_id) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT update_id) FILTER (WHERE epoch_us(delivered_at) - epoch_us(revised_at) > 86400000000) AS late_records,
       max(floor((epoch_us(delivered_at) - epoch_us(revised_at)) / 1000000.0))::BIGINT AS max_lateness_s,
       min(delivered_at) AS first_delivered,
       max(delivered_at) AS last_delivered
FROM parcel_fact_updates
GROUP BY batch_id
