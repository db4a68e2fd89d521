SELECT 'statistic' AS family, c.instance_number, c.snap_id, n.stat_name AS name,
       CAST(n.class AS INTEGER) AS class_bits, CAST(NULL AS VARCHAR) AS wait_class,
       CAST(c.value AS DECIMAL(28,2)) AS value
FROM (SELECT DISTINCT instance_number, snap_id, statistic_no, value FROM stat_counters) c
JOIN stat_names n ON c.statistic_no = n.statistic_no
UNION ALL
SELECT 'wait', c.instance_number, c.snap_id, c.event_name, NULL, e.wait_class,
       CAST(c.time_waited_micro AS DECIMAL(28,2))
FROM (SELECT DISTINCT instance_number, snap_id, event_name, time_waited_micro FROM wait_counters) c
JOIN event_names e ON c.event_name = e.name
UNION ALL
SELECT 'time', c.instance_number, c.snap_id, t.stat_name, NULL, NULL, CAST(c.value AS DECIMAL(28,2))
FROM (SELECT DISTINCT instance_number, snap_id, stat_id, value FROM time_counters) c
JOIN time_names t ON c.stat_id = t.stat_id
