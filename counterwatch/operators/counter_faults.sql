WITH readings AS (
    SELECT DISTINCT 'statistic' AS family, instance_number, snap_id, stat_name AS name, value,
           CAST(0 AS DECIMAL(28,2)) AS waits,
           statistic_no IN (SELECT statistic_no FROM stat_names) AS known
    FROM stat_counters
    UNION ALL
    SELECT DISTINCT 'wait', instance_number, snap_id, event_name, time_waited_micro, total_waits,
           event_name IN (SELECT name FROM event_names)
    FROM wait_counters
    UNION ALL
    SELECT DISTINCT 'time', instance_number, snap_id, stat_name, value, 0,
           stat_id IN (SELECT stat_id FROM time_names)
    FROM time_counters
),
snaps AS (SELECT DISTINCT instance_number, snap_id, startup_time FROM snapshots),
met AS (SELECT r.*, s.startup_time FROM readings r LEFT JOIN snaps s USING (instance_number, snap_id)),
falls AS (
    SELECT *, last_value(value IGNORE NULLS) OVER w AS last_value_,
           last_value(waits IGNORE NULLS) OVER w AS last_waits
    FROM met WHERE startup_time IS NOT NULL AND NOT (family = 'statistic' AND contains(name, 'memory'))
    WINDOW w AS (PARTITION BY family, instance_number, name, startup_time ORDER BY snap_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
spans AS (
    SELECT family, instance_number, name, startup_time, min(snap_id) AS lo, max(snap_id) AS hi
    FROM met WHERE startup_time IS NOT NULL GROUP BY family, instance_number, name, startup_time
)
SELECT family, instance_number, snap_id, name, 'null' AS fault, value
FROM met WHERE value IS NULL OR waits IS NULL
UNION ALL
SELECT family, instance_number, snap_id, name, 'no_snapshot', value FROM met WHERE startup_time IS NULL
UNION ALL
SELECT family, instance_number, snap_id, name, 'unknown_name', value FROM met WHERE NOT known
UNION ALL
SELECT family, instance_number, snap_id, name, 'fell', value
FROM falls WHERE value < last_value_ OR waits < last_waits
UNION ALL
SELECT p.family, p.instance_number, s.snap_id, p.name, 'gap', NULL
FROM spans p JOIN snaps s USING (instance_number, startup_time)
WHERE s.snap_id BETWEEN p.lo AND p.hi
  AND NOT EXISTS (SELECT 1 FROM met m WHERE m.family = p.family AND m.name = p.name
                  AND m.instance_number = p.instance_number AND m.snap_id = s.snap_id)
