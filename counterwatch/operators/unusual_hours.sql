WITH snaps AS (
  SELECT DISTINCT instance_number, snap_id, startup_time, begin_interval_time, end_interval_time FROM snapshots
), steps AS (
  SELECT a.instance_number, a.snap_id, b.snap_id AS previous_id, a.begin_interval_time AS hour_start,
         date_diff('microsecond', b.end_interval_time, a.end_interval_time) / 3.6e9 AS hours
  FROM snaps a ASOF JOIN snaps b ON a.instance_number = b.instance_number AND a.snap_id > b.snap_id
  WHERE a.startup_time = b.startup_time AND a.end_interval_time > b.end_interval_time
), readings AS (
  SELECT DISTINCT 'statistic' AS family, instance_number, snap_id, stat_name AS name, value
  FROM stat_counters WHERE stat_name NOT LIKE '%memory%'
  UNION ALL SELECT DISTINCT 'wait', instance_number, snap_id, event_name, time_waited_micro FROM wait_counters
  UNION ALL SELECT DISTINCT 'time', instance_number, snap_id, stat_name, value FROM time_counters
), rates AS (
  SELECT c.family, c.instance_number, c.name, c.snap_id, hour_start, (c.value - o.value)::DOUBLE / hours AS rate
  FROM steps s
  JOIN readings c ON c.instance_number = s.instance_number AND c.snap_id = s.snap_id
  JOIN readings o ON o.instance_number = s.instance_number AND o.snap_id = s.previous_id
                 AND o.family = c.family AND o.name = c.name
  WHERE c.value >= o.value
), compared AS (
  SELECT r.family, r.instance_number, r.name, r.snap_id, r.hour_start, r.rate, ln(1 + r.rate) AS l,
         list(ln(1 + e.rate)) AS seen, median(ln(1 + e.rate)) AS m
  FROM rates r JOIN rates e
    ON e.family = r.family AND e.instance_number = r.instance_number AND e.name = r.name
   AND hour(e.hour_start) = hour(r.hour_start)
   AND e.hour_start::DATE BETWEEN r.hour_start::DATE - 28 AND r.hour_start::DATE - 1
  GROUP BY ALL HAVING count(*) >= 7
)
SELECT family, instance_number, name, snap_id, hour_start, rate, exp(m) - 1 AS usual,
       CASE WHEN l > m THEN 'high' ELSE 'low' END AS direction, len(seen) AS compared
FROM compared
WHERE abs(l - m) > 8 * list_aggregate(list_transform(seen, lambda x: abs(x - m)), 'median')
