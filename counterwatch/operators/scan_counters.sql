SELECT DISTINCT instance_number, snap_id, stat_name AS name,
       CAST(value AS DECIMAL(28,2)) AS value
FROM stat_counters
