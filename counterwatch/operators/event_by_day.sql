WITH s AS (
    SELECT DISTINCT snap_id, instance_number, begin_interval_time, end_interval_time FROM snapshots
),
bk AS (
    SELECT instance_number, CAST(date_trunc('day', end_interval_time) AS TIMESTAMP) AS snap_time,
           min(snap_id) + (-1) AS open_id, max(snap_id) AS max_snap_id
    FROM s GROUP BY instance_number, date_trunc('day', end_interval_time)
),
r AS (
    SELECT DISTINCT instance_number, snap_id, event_name AS name, CAST(time_waited_micro AS DECIMAL(28,2)) AS time_waited_micro,
           CAST(total_waits AS DECIMAL(28,2)) AS total_waits FROM wait_counters
),
o AS (
    SELECT bk.instance_number, bk.snap_time, bk.open_id, bk.max_snap_id, r.name, r.time_waited_micro AS o_time_waited_micro, r.total_waits AS o_total_waits
    FROM bk JOIN r ON r.instance_number = bk.instance_number AND r.snap_id = bk.open_id
),
c AS (
    SELECT bk.instance_number, bk.snap_time, bk.max_snap_id, r.name, r.time_waited_micro AS c_time_waited_micro, r.total_waits AS c_total_waits
    FROM bk JOIN r ON r.instance_number = bk.instance_number AND r.snap_id = bk.max_snap_id
),
p AS (
    SELECT coalesce(o.instance_number, c.instance_number) AS instance_number,
           coalesce(o.name, c.name) AS name,
           coalesce(o.snap_time, c.snap_time) AS snap_time,
           o.open_id AS open_snap_id, coalesce(o.max_snap_id, c.max_snap_id) AS max_snap_id,
           CASE WHEN c_time_waited_micro IS NULL THEN 0 WHEN c_time_waited_micro - coalesce(o_time_waited_micro, 0) < 0 THEN c_time_waited_micro ELSE c_time_waited_micro - coalesce(o_time_waited_micro, 0) END AS time_waited_micro,
           CASE WHEN c_total_waits IS NULL THEN 0 WHEN c_total_waits - coalesce(o_total_waits, 0) < 0 THEN c_total_waits ELSE c_total_waits - coalesce(o_total_waits, 0) END AS total_waits
    FROM o FULL JOIN c ON o.instance_number = c.instance_number AND o.snap_time = c.snap_time
                       AND o.name = c.name
)
SELECT instance_number, name, snap_time, open_snap_id AS min_snap_id, max_snap_id,
       CAST(round(time_waited_micro, -4) / 1000000 AS DECIMAL(28,2)) AS time_waited_sec,
       CASE WHEN coalesce(total_waits, 0) = 0 THEN CAST(0 AS DECIMAL(28,3))
            ELSE CAST(CAST(sign(time_waited_micro) * ((2 * abs(CAST(time_waited_micro * 100 AS HUGEINT)) + CAST(total_waits * 100 AS HUGEINT))
                 // (2 * CAST(total_waits * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(28,3)) END AS avg_time_waited_ms,
       CAST(total_waits AS DECIMAL(28,2)) AS total_waits
FROM p
