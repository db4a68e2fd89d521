WITH days AS (
  SELECT DISTINCT instance_number, snap_id, begin_interval_time::DATE AS log_time FROM snapshots
), rows AS (
  SELECT 'stat_counters' AS source, instance_number, snap_id, hash(c) AS content FROM stat_counters c
  UNION ALL SELECT 'wait_counters', instance_number, snap_id, hash(c) FROM wait_counters c
  UNION ALL SELECT 'time_counters', instance_number, snap_id, hash(c) FROM time_counters c
  UNION ALL SELECT 'snapshots', instance_number, snap_id, hash(c) FROM snapshots c
)
SELECT source, log_time, r.instance_number, count(*) AS received, count(DISTINCT content) AS stored
FROM rows r ASOF LEFT JOIN days d ON r.instance_number = d.instance_number AND r.snap_id >= d.snap_id
GROUP BY ALL
