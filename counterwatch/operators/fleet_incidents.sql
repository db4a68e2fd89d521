WITH j AS (
    SELECT target_name, end_time, unnest(regexp_extract_all(output, '[^@]+')) AS run
    FROM job_outputs
    WHERE target_type = 'database_instance' AND job_owner = 'CAPMON'
      AND job_name LIKE 'CAPACITY_EXPORT_%' AND step_name = 'export_warnings'
      AND output IS NOT NULL
),
r AS (
    SELECT target_name, end_time, str_split(run, '|') AS p FROM j WHERE starts_with(run, '|')
),
recs AS (
    SELECT target_name, CAST(end_time AS DATE) AS day,
           nullif(trim(p[2], ' '), '') AS exception, nullif(trim(p[3], ' '), '') AS statistic_type,
           nullif(trim(p[4], ' '), '') AS statistic_name, nullif(trim(p[5], ' '), '') AS instance,
           CASE WHEN regexp_full_match(trim(p[6], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                THEN try_cast(trim(p[6], ' ') AS DECIMAL(38,2)) END AS amount
    FROM r
),
days AS (
    SELECT target_name, day, row_number() OVER (PARTITION BY target_name ORDER BY day) AS number
    FROM (SELECT DISTINCT target_name, CAST(end_time AS DATE) AS day FROM job_outputs
          WHERE target_type = 'database_instance' AND job_owner = 'CAPMON'
            AND job_name LIKE 'CAPACITY_EXPORT_%' AND step_name = 'export_warnings'
            AND output IS NOT NULL)
),
marked AS (
    SELECT recs.*, number,
           coalesce(number - lag(number) OVER (
               PARTITION BY recs.target_name, exception, statistic_type, statistic_name, instance
               ORDER BY number), 2) > 1 AS starts
    FROM recs JOIN days ON days.target_name = recs.target_name AND days.day = recs.day
),
runs AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (
               PARTITION BY target_name, exception, statistic_type, statistic_name, instance
               ORDER BY number RANGE UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT target_name, exception, statistic_type, statistic_name, instance,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days,
       count(*) AS records, max(amount) AS peak_value,
       max(day) = (SELECT max(day) FROM days d WHERE d.target_name = runs.target_name) AS is_open
FROM runs GROUP BY target_name, exception, statistic_type, statistic_name, instance, run
