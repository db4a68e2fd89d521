WITH snaps AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time,
           end_interval_time, snap_time, CAST(begin_interval_time AS DATE) AS log_time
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
bounds AS (
    SELECT s.instance_number, s.log_time, s.startup_time, s.first_snap_id AS begin_snap_id,
           CASE WHEN s.first_snap_id = l.last_first AND o.next_startup = s.startup_time
                THEN o.next_snap_id ELSE s.last_snap_id END AS end_snap_id,
           coalesce(s.first_snap_id = l.last_first AND o.next_startup = s.startup_time, false)
               AS extended
    FROM segs s JOIN lastseg l USING (instance_number, log_time)
    LEFT JOIN opening o USING (instance_number, log_time)
),
fin AS (
    SELECT b.* FROM bounds b
    JOIN (SELECT instance_number, max(log_time) AS last_day FROM bounds GROUP BY instance_number) x
      ON b.instance_number = x.instance_number AND b.log_time < x.last_day
),
s1 AS (
    SELECT 'STATISTIC' AS metric_type, stat_name AS name, instance_number, snap_id, value
    FROM stat_counters
),
sc AS (
    SELECT DISTINCT instance_number, snap_id, stat_id, stat_name, value FROM stat_counters
),
s2 AS (
    SELECT 'STAT CLASS' AS metric_type, cls.cname AS name, sc.instance_number, sc.snap_id,
           CAST(sum(coalesce(sc.value, 0)) AS DECIMAL(28,2)) AS value
    FROM sc JOIN stat_names n ON sc.stat_id = n.stat_id
    JOIN (VALUES (1, 'User'), (2, 'Redo'), (4, 'Enqueue'), (8, 'Cache'), (16, 'Parallel Server'), (32, 'OS'), (64, 'SQL'), (128, 'Debug')) AS cls(bit, cname) ON (n.class & cls.bit) <> 0
    WHERE sc.stat_name NOT LIKE '%memory%'
    GROUP BY cls.cname, sc.instance_number, sc.snap_id
),
s3 AS (
    SELECT 'EVENT' AS metric_type, event_name AS name, instance_number, snap_id,
           time_waited_micro AS value
    FROM wait_counters
),
wc AS (
    SELECT DISTINCT instance_number, snap_id, event_name, wait_class, time_waited_micro
    FROM wait_counters
),
s4 AS (
    SELECT 'WAIT CLASS' AS metric_type, wait_class AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(time_waited_micro, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM wc WHERE wait_class <> 'Idle'
    GROUP BY wait_class, instance_number, snap_id
),
tc AS (
    SELECT DISTINCT instance_number, snap_id, stat_id, stat_name, value FROM time_counters
),
s5 AS (
    SELECT 'OS STAT' AS metric_type, 'CPU Used' AS name, instance_number, snap_id,
           CAST(round(sum(coalesce(value, 0)), -4) / 1000000 AS DECIMAL(28,2)) AS value
    FROM tc WHERE lower(stat_name) LIKE '%cpu%'
    GROUP BY instance_number, snap_id
),
ser AS (
    SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3
    UNION ALL SELECT * FROM s4 UNION ALL SELECT * FROM s5
),
mon AS (
    SELECT DISTINCT metric_type, name FROM metric_catalog WHERE monitored = 'Y'
),
rd AS (
    SELECT DISTINCT b.instance_number, b.log_time, b.startup_time, s.metric_type, s.name,
           s.snap_id, s.value
    FROM ser s JOIN bounds b
      ON s.instance_number = b.instance_number
     AND s.snap_id BETWEEN b.begin_snap_id AND b.end_snap_id
),
dl AS (
    SELECT *, value - lag(value) OVER w AS delta,
           first_value(value) OVER wa AS first_reading,
           min(snap_id) OVER wa AS fs, max(snap_id) OVER wa AS ls
    FROM rd
    WINDOW w AS (PARTITION BY metric_type, name, instance_number, log_time, startup_time
                 ORDER BY snap_id),
           wa AS (PARTITION BY metric_type, name, instance_number, log_time, startup_time
                  ORDER BY snap_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
seg AS (
    SELECT log_time, metric_type, name, instance_number, startup_time,
           min(fs) AS begin_snap_id, min(ls) AS end_snap_id,
           CAST(max(value) - min(first_reading) AS DECIMAL(28,2)) AS value,
           CAST(min(delta) AS DECIMAL(28,2)) AS daily_min,
           CAST(sum(delta) AS DOUBLE) / count(delta) AS daily_avg,
           CAST(max(delta) AS DECIMAL(28,2)) AS daily_max,
           sum(delta) AS delta_sum, count(delta) AS delta_count
    FROM dl WHERE delta IS NOT NULL
      AND (metric_type, name) IN (SELECT metric_type, name FROM mon)
    GROUP BY log_time, metric_type, name, instance_number, startup_time
),
day AS (
    SELECT log_time, metric_type, name, instance_number, count(*) AS segments,
           sum(coalesce(value, 0)) AS value_sum, arg_min(value, begin_snap_id) AS first_value,
           min(begin_snap_id) AS begin_snap_id, arg_max(end_snap_id, begin_snap_id) AS end_snap_id,
           arg_max(startup_time, begin_snap_id) AS startup_time,
           min(daily_min) AS pool_min, max(daily_max) AS pool_max,
           CAST(sum(delta_sum) AS DOUBLE) / sum(delta_count) AS pool_avg
    FROM seg GROUP BY log_time, metric_type, name, instance_number
),
fresh AS (
SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id,
       CASE WHEN segments = 1 THEN 'Y' ELSE 'N' END AS counted,
       CAST(CASE WHEN segments = 1 THEN first_value ELSE value_sum END AS DECIMAL(28,2)) AS value,
       startup_time,
       CAST(pool_min AS DECIMAL(28,2)) AS daily_min, pool_avg AS daily_avg,
       CAST(pool_max AS DECIMAL(28,2)) AS daily_max,
       CASE WHEN segments = 1 THEN NULL
            ELSE 'instance restarted: ' || segments || ' segments summed' END AS comments
FROM day
)
SELECT DISTINCT * FROM (
    SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value, startup_time, daily_min, daily_avg, daily_max, comments FROM metric_history
    UNION ALL
    SELECT log_time, metric_type, name, instance_number, begin_snap_id, end_snap_id, counted, value, startup_time, daily_min, daily_avg, daily_max, comments FROM fresh f
    WHERE NOT EXISTS (SELECT 1 FROM metric_history h WHERE h.log_time = f.log_time
                      AND h.metric_type = f.metric_type AND h.name = f.name)
)
