SELECT 'catalog' AS tbl, 'key' AS rule,
       concat_ws('|', coalesce(metric_type, ''), coalesce(name, '')) AS detail
FROM metric_catalog GROUP BY metric_type, name HAVING count(*) > 1
UNION ALL
SELECT 'history', 'key', concat_ws('|', CAST(log_time AS VARCHAR), metric_type, name,
                                   CAST(instance_number AS VARCHAR))
FROM metric_history GROUP BY log_time, metric_type, name, instance_number HAVING count(*) > 1
UNION ALL SELECT 'catalog', 'not_null', 'name' FROM metric_catalog WHERE name IS NULL
UNION ALL SELECT 'catalog', 'not_null', 'metric_type' FROM metric_catalog WHERE metric_type IS NULL
UNION ALL SELECT 'catalog', 'not_null', 'monitored' FROM metric_catalog WHERE monitored IS NULL
UNION ALL SELECT 'catalog', 'not_null', 'who' FROM metric_catalog WHERE who IS NULL
UNION ALL SELECT 'history', 'not_null', 'log_time' FROM metric_history WHERE log_time IS NULL
UNION ALL SELECT 'history', 'not_null', 'begin_snap_id' FROM metric_history WHERE begin_snap_id IS NULL
UNION ALL SELECT 'history', 'not_null', 'end_snap_id' FROM metric_history WHERE end_snap_id IS NULL
UNION ALL SELECT 'history', 'not_null', 'name' FROM metric_history WHERE name IS NULL
UNION ALL SELECT 'history', 'not_null', 'instance_number' FROM metric_history WHERE instance_number IS NULL
UNION ALL SELECT 'history', 'not_null', 'counted' FROM metric_history WHERE counted IS NULL
UNION ALL
SELECT 'catalog', 'flag', 'monitored=' || monitored FROM metric_catalog
WHERE monitored IS NOT NULL AND monitored NOT IN ('Y', 'N')
UNION ALL
SELECT 'history', 'flag', 'counted=' || counted FROM metric_history
WHERE counted IS NOT NULL AND counted NOT IN ('Y', 'N')
UNION ALL SELECT 'catalog', 'length', 'name: ' || name FROM metric_catalog WHERE strlen(name) > 64
UNION ALL SELECT 'catalog', 'length', 'metric_type: ' || metric_type FROM metric_catalog WHERE strlen(metric_type) > 10
UNION ALL SELECT 'catalog', 'length', 'who: ' || who FROM metric_catalog WHERE strlen(who) > 30
UNION ALL SELECT 'history', 'length', 'name: ' || name FROM metric_history WHERE strlen(name) > 64
UNION ALL SELECT 'history', 'length', 'metric_type: ' || metric_type FROM metric_history WHERE strlen(metric_type) > 10
UNION ALL SELECT 'history', 'length', 'comments: ' || comments FROM metric_history WHERE strlen(comments) > 4000
UNION ALL
SELECT 'history', 'reference', concat_ws('|', CAST(h.log_time AS VARCHAR), h.metric_type, h.name,
                                         CAST(h.instance_number AS VARCHAR))
FROM metric_history h
WHERE NOT EXISTS (SELECT 1 FROM metric_catalog c
                  WHERE c.metric_type = h.metric_type AND c.name = h.name)
