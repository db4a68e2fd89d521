WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(snap_time AS DATE) AS log_time
    FROM snapshots
),
segs AS (
    SELECT instance_number, log_time, startup_time, min(snap_id) AS first_snap_id,
           max(snap_id) AS last_snap_id, count(*) AS snapshots
    FROM snaps GROUP BY instance_number, log_time, startup_time
),
opening AS (
    SELECT instance_number, log_time - 1 AS log_time, arg_min(snap_id, snap_id) AS next_snap_id,
           arg_min(startup_time, snap_id) AS next_startup
    FROM snaps GROUP BY instance_number, log_time
),
lastseg AS (
    SELECT instance_number, log_time, max(first_snap_id) AS last_first
    FROM segs GROUP BY instance_number, log_time
),
allb AS (
    SELECT s.instance_number, s.log_time, s.startup_time, s.first_snap_id AS begin_snap_id,
           CASE WHEN s.first_snap_id = l.last_first AND o.next_startup = s.startup_time
                THEN o.next_snap_id ELSE s.last_snap_id END AS end_snap_id,
           coalesce(s.first_snap_id = l.last_first AND o.next_startup = s.startup_time, false)
               AS extended
    FROM segs s JOIN lastseg l USING (instance_number, log_time)
    LEFT JOIN opening o USING (instance_number, log_time)
),
bounds AS (
    SELECT b.* FROM allb b
    JOIN (SELECT instance_number, max(log_time) AS last_day FROM allb GROUP BY instance_number) x
      ON b.instance_number = x.instance_number AND b.log_time < x.last_day
),
s1 AS (
    SELECT 'STATISTIC' AS metric_type, stat_name AS name, instance_number, snap_id, value
    FROM stat_counters
),
sc AS (
    SELECT DISTINCT instance_number, snap_id, stat_id, statistic_no, value FROM stat_counters
),
s2 AS (
    SELECT 'STAT CLASS' AS metric_type, cls.cname AS name, sc.instance_number, sc.snap_id,
           CAST(sum(coalesce(sc.value, 0)) AS DECIMAL(28,2)) AS value
    FROM sc JOIN stat_names n ON sc.statistic_no = n.statistic_no
    JOIN (VALUES (1, 'User'), (2, 'Redo'), (4, 'Enqueue'), (8, 'Cache'), (16, 'Parallel Server'), (32, 'OS'), (64, 'SQL'), (128, 'Debug')) AS cls(bit, cname) ON (n.class & cls.bit) <> 0
    GROUP BY cls.cname, sc.instance_number, sc.snap_id
),
s3 AS (
    SELECT 'EVENT' AS metric_type, event_name AS name, instance_number, snap_id,
           time_waited_micro AS value
    FROM wait_counters
),
wc AS (
    SELECT DISTINCT c.instance_number, c.snap_id, c.event_name, e.wait_class, c.time_waited_micro
    FROM wait_counters c JOIN event_names e ON c.event_name = e.name
),
s4 AS (
    SELECT 'WAIT CLASS' AS metric_type, wait_class AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(time_waited_micro, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM wc WHERE wait_class <> 'Idle'
    GROUP BY wait_class, instance_number, snap_id
),
ser AS (
    SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3
    UNION ALL SELECT * FROM s4
),
ep AS (
    SELECT b.instance_number, b.log_time, b.startup_time, b.begin_snap_id, b.end_snap_id,
           s.metric_type, s.name,
           max(CASE WHEN s.snap_id = b.begin_snap_id THEN coalesce(s.value, 0) END) AS opening,
           max(CASE WHEN s.snap_id = b.end_snap_id THEN coalesce(s.value, 0) END) AS closing,
           bool_or(s.snap_id = b.begin_snap_id) AS has_open,
           bool_or(s.snap_id = b.end_snap_id) AS has_close
    FROM bounds b JOIN ser s
      ON s.instance_number = b.instance_number
     AND (s.snap_id = b.begin_snap_id OR s.snap_id = b.end_snap_id)
    GROUP BY b.instance_number, b.log_time, b.startup_time, b.begin_snap_id, b.end_snap_id,
             s.metric_type, s.name
),
eseg AS (
    SELECT log_time, metric_type, name, instance_number, startup_time, begin_snap_id,
           end_snap_id, CAST(closing - opening AS DECIMAL(28,2)) AS value
    FROM ep WHERE has_open AND has_close
),
tcc AS (
    SELECT DISTINCT c.instance_number, c.snap_id, c.stat_id, t.stat_name, c.value
    FROM time_counters c JOIN time_names t ON c.stat_id = t.stat_id
),
cser AS (
    SELECT 'OS STAT' AS metric_type, 'CPU Used' AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(value, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM tcc WHERE lower(stat_name) LIKE '%cpu%'
    GROUP BY instance_number, snap_id
),
cep AS (
    SELECT b.instance_number, b.log_time, b.startup_time, b.begin_snap_id, b.end_snap_id,
           s.metric_type, s.name,
           max(CASE WHEN s.snap_id = b.begin_snap_id THEN coalesce(s.value, 0) END) AS opening,
           max(CASE WHEN s.snap_id = b.end_snap_id THEN coalesce(s.value, 0) END) AS closing,
           bool_or(s.snap_id = b.begin_snap_id) AS has_open,
           bool_or(s.snap_id = b.end_snap_id) AS has_close
    FROM bounds b JOIN cser s
      ON s.instance_number = b.instance_number
     AND (s.snap_id = b.begin_snap_id OR s.snap_id = b.end_snap_id)
    GROUP BY b.instance_number, b.log_time, b.startup_time, b.begin_snap_id, b.end_snap_id,
             s.metric_type, s.name
),
ceseg AS (
    SELECT log_time, metric_type, name, instance_number, startup_time, begin_snap_id,
           end_snap_id, CAST(closing - opening AS DECIMAL(28,2)) AS value
    FROM cep WHERE has_open AND has_close
),
cpu_seg AS (
    SELECT b.log_time, 'OS STAT' AS metric_type, 'CPU Used' AS name, b.instance_number,
           b.startup_time, b.begin_snap_id, b.end_snap_id, e.value
    FROM bounds b LEFT JOIN ceseg e
      ON b.instance_number = e.instance_number AND b.log_time = e.log_time
     AND b.startup_time = e.startup_time
),
mon AS (
    SELECT DISTINCT metric_type, name FROM metric_catalog WHERE monitored = 'Y'
),
segs_all AS (
    SELECT * FROM eseg UNION ALL SELECT * FROM cpu_seg
),
day AS (
    SELECT log_time, metric_type, name, instance_number, count(*) AS segments,
           sum(coalesce(value, 0)) AS value_sum, any_value(value) AS one_value,
           min(begin_snap_id) AS begin_snap_id, arg_max(end_snap_id, begin_snap_id) AS end_snap_id,
           arg_max(startup_time, begin_snap_id) AS startup_time
    FROM segs_all
    WHERE (metric_type, name) IN (SELECT metric_type, name FROM mon)
    GROUP BY log_time, metric_type, name, instance_number
),
fresh AS (
SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id,
       CASE WHEN segments = 1 THEN 'Y' ELSE 'N' END AS counted,
       CAST(CASE WHEN segments = 1 THEN one_value ELSE value_sum END AS DECIMAL(28,2)) AS value,
       startup_time, CAST(NULL AS DECIMAL(28,2)) AS daily_min, CAST(NULL AS DOUBLE) AS daily_avg,
       CAST(NULL AS DECIMAL(28,2)) AS daily_max,
       CASE WHEN segments = 1 THEN NULL
            ELSE 'instance restarted: ' || segments || ' segments summed' END AS comments
FROM day
),
pending AS (
    SELECT DISTINCT log_time FROM bounds
    WHERE log_time NOT IN (SELECT log_time FROM metric_history)
),
keys AS (SELECT DISTINCT metric_type, name FROM metric_catalog),
newh AS (
    SELECT DISTINCT * FROM (
        SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value, startup_time, daily_min, daily_avg, daily_max, comments FROM metric_history h
        WHERE NOT (h.log_time IN (SELECT log_time FROM pending)
                   AND EXISTS (SELECT 1 FROM keys k WHERE k.metric_type = h.metric_type AND k.name = h.name))
        UNION ALL
        SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value, startup_time, daily_min, daily_avg, daily_max, comments FROM fresh WHERE log_time IN (SELECT log_time FROM pending)
    )
    WHERE CAST(log_time AS TIMESTAMP) >=
          (SELECT CAST(max(log_time) AS TIMESTAMP) + INTERVAL 25 HOUR FROM pending) - INTERVAL 91 DAY
),
h AS (SELECT DISTINCT * FROM newh),
c AS (
    SELECT DISTINCT metric_type, name, pct_threshold, amt_threshold, spike_threshold
    FROM metric_catalog WHERE monitored = 'Y'
),
gd AS (
    SELECT instance_number, log_time, bool_or(counted = 'Y') AS any_counted
    FROM newh GROUP BY instance_number, log_time
),
gate AS (
    SELECT instance_number, log_time,
           CAST(sum(CAST(any_counted AS INTEGER)) OVER (PARTITION BY instance_number ORDER BY log_time
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS counted_days
    FROM gd
),
hb AS (
    SELECT h.*, c.pct_threshold, c.amt_threshold, c.spike_threshold,
           min(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS min_value,
           sum(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS value_sum,
           count(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS value_count,
           max(CASE WHEN h.counted = 'Y' THEN h.value END) OVER w AS max_value,
           min(CASE WHEN h.counted = 'Y' THEN h.daily_min END) OVER w AS min_daily_min,
           sum(CASE WHEN h.counted = 'Y' THEN h.daily_avg END) OVER w AS daily_avg_sum,
           count(CASE WHEN h.counted = 'Y' THEN h.daily_avg END) OVER w AS daily_avg_count,
           max(CASE WHEN h.counted = 'Y' THEN h.daily_max END) OVER w AS max_daily_max,
           count(CASE WHEN h.counted = 'Y' THEN 1 END) OVER w AS counted_rows
    FROM h JOIN c ON h.metric_type = c.metric_type AND h.name = c.name
    WINDOW w AS (PARTITION BY h.metric_type, h.name, h.instance_number
                 ORDER BY h.log_time - DATE '1970-01-01' RANGE BETWEEN 89 PRECEDING AND 1 PRECEDING)
),
j AS (
    SELECT hb.*,
           CASE WHEN value_count > 0 THEN CAST(value_sum AS DOUBLE) / value_count END AS avg_value,
           CASE WHEN value_count > 0 THEN CAST(value_sum AS DOUBLE) / value_count END * (1 + CAST(coalesce(pct_threshold, 0) AS DOUBLE) / 100) AS high_threshold,
           CASE WHEN daily_avg_count > 0 THEN daily_avg_sum / daily_avg_count END AS avg_daily_avg,
           CAST(max_daily_max AS DOUBLE) * (1 + CAST(coalesce(pct_threshold, 0) AS DOUBLE) / 100) AS daily_max_threshold,
           CASE WHEN coalesce(daily_avg - CAST(daily_min AS DOUBLE), 0) <= 0 THEN 0.0
     ELSE (CAST(daily_max AS DOUBLE) - daily_avg) / (daily_avg - CAST(daily_min AS DOUBLE)) END AS spike_value
    FROM hb JOIN gate g ON hb.instance_number = g.instance_number AND hb.log_time = g.log_time
    WHERE hb.counted_rows > 0 AND g.counted_days >= 5
)
SELECT log_time, metric_type, name, instance_number, value, min_value, avg_value, max_value,
       high_threshold, CAST(NULL AS DECIMAL(28,2)) AS daily_min, CAST(NULL AS DOUBLE) AS daily_avg,
       CAST(NULL AS DECIMAL(28,2)) AS daily_max, CAST(NULL AS DECIMAL(28,2)) AS min_daily_min,
       CAST(NULL AS DOUBLE) AS avg_daily_avg, CAST(NULL AS DECIMAL(28,2)) AS max_daily_max,
       CAST(NULL AS DOUBLE) AS daily_max_threshold, CAST(NULL AS DOUBLE) AS spike_value,
       CAST(NULL AS DECIMAL(28,2)) AS spike_threshold, CAST(NULL AS VARCHAR) AS warning_type, comments
FROM j
WHERE coalesce(value * value_count * 100 > value_sum * (100 + coalesce(pct_threshold, 0)), false)
  AND log_time IN (SELECT log_time FROM pending)
