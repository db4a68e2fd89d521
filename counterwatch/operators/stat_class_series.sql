WITH sc AS (
    SELECT DISTINCT instance_number, snap_id, stat_id, stat_name, value FROM stat_counters
),
ser AS (
    SELECT 'STAT CLASS' AS metric_type, cls.cname AS name, sc.instance_number, sc.snap_id,
           CAST(sum(coalesce(sc.value, 0)) AS DECIMAL(28,2)) AS value
    FROM sc JOIN stat_names n ON sc.stat_id = n.stat_id
    JOIN (VALUES (1, 'User'), (2, 'Redo'), (4, 'Enqueue'), (8, 'Cache'), (16, 'Parallel Server'), (32, 'OS'), (64, 'SQL'), (128, 'Debug')) AS cls(bit, cname) ON (n.class & cls.bit) <> 0
    WHERE sc.stat_name NOT LIKE '%memory%'
    GROUP BY cls.cname, sc.instance_number, sc.snap_id
)
SELECT metric_type, name, instance_number, snap_id, value FROM ser
