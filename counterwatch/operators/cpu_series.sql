WITH tc AS (
    SELECT DISTINCT instance_number, snap_id, stat_id, stat_name, value FROM time_counters
),
ser AS (
    SELECT 'OS STAT' AS metric_type, 'CPU Used' AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(value, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM tc WHERE lower(stat_name) LIKE '%cpu%'
    GROUP BY instance_number, snap_id
)
SELECT metric_type, name, instance_number, snap_id, value FROM ser
