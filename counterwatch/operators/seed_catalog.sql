WITH rows AS (
    SELECT DISTINCT 'STATISTIC' AS metric_type, stat_name AS name FROM stat_names
    UNION ALL SELECT 'STAT CLASS', cname FROM (VALUES (1, 'User'), (2, 'Redo'), (4, 'Enqueue'), (8, 'Cache'), (16, 'Parallel Server'), (32, 'OS'), (64, 'SQL'), (128, 'Debug')) AS cls(bit, cname)
    UNION ALL SELECT DISTINCT 'EVENT', name FROM event_names
    UNION ALL SELECT DISTINCT 'WAIT CLASS', wait_class FROM event_names WHERE wait_class <> 'Idle'
    UNION ALL SELECT 'OS STAT', 'CPU Used'
),
d AS (
    SELECT *, CASE
        WHEN metric_type = 'STATISTIC' AND name IN ('table scans (long tables)',
             'table scans (short tables)', 'index fast full scans (full)', 'sorts (disk)') THEN 1
        WHEN metric_type IN ('STAT CLASS', 'WAIT CLASS', 'OS STAT') THEN 1 END AS on_
    FROM rows
)
SELECT metric_type, name, CASE WHEN on_ = 1 THEN 'Y' ELSE 'N' END AS monitored, 'auto' AS who,
       CAST(CASE WHEN on_ = 1 THEN 50 END AS DECIMAL(28,2)) AS pct_threshold,
       CAST(CASE WHEN on_ IS NULL THEN NULL WHEN metric_type = 'STATISTIC' THEN 50
                 WHEN metric_type = 'STAT CLASS' THEN 10000 WHEN metric_type = 'WAIT CLASS' THEN 500
                 ELSE 20 END AS DECIMAL(28,2)) AS amt_threshold,
       CAST(CASE WHEN on_ = 1 THEN 20 END AS DECIMAL(28,2)) AS spike_threshold,
       (SELECT CAST(max(log_time) AS TIMESTAMP) + INTERVAL 25 HOUR FROM metric_history) AS updated
FROM d
