WITH wc AS (
    SELECT DISTINCT instance_number, snap_id, event_name, wait_class, time_waited_micro
    FROM wait_counters
),
ser AS (
    SELECT 'WAIT CLASS' AS metric_type, wait_class AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(time_waited_micro, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM wc WHERE wait_class <> 'Idle'
    GROUP BY wait_class, instance_number, snap_id
)
SELECT metric_type, name, instance_number, snap_id, value FROM ser
