WITH i AS (
    SELECT DISTINCT snap_id, instance_number, startup_time, begin_interval_time AS b,
           end_interval_time AS e
    FROM snapshots
), d AS (
    SELECT *, unnest(generate_series(date_trunc('day', b)::TIMESTAMP,
                                     greatest(b, e - INTERVAL 1 SECOND), INTERVAL 1 DAY)) AS day
    FROM i
), s AS (
    SELECT snap_id, instance_number, CAST(day AS DATE) AS log_time, b >= day AS own,
           CASE WHEN b >= day THEN startup_time END AS startup_time,
           greatest(date_diff('second', day, b), 0) AS b,
           least(date_diff('second', day, e), 86400) AS e
    FROM d
), r AS (
    SELECT *, coalesce(max(e) OVER (PARTITION BY instance_number, log_time ORDER BY b, snap_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS reach
    FROM s
)
SELECT instance_number, log_time, count(*) FILTER (own) AS snapshots,
       count(DISTINCT startup_time) AS startups,
       sum(greatest(e - greatest(b, reach), 0)) / 3600.0 AS covered_hours,
       24.0 - sum(greatest(e - greatest(b, reach), 0)) / 3600.0 AS missing_hours,
       greatest(max(greatest(b - reach, 0)), 86400 - max(e)) / 3600.0 AS longest_gap_hours
FROM r GROUP BY instance_number, log_time
