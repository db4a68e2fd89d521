WITH j AS (
    SELECT target_name, end_time, unnest(regexp_extract_all(output, '[^@]+')) AS run
    FROM job_outputs
    WHERE target_type = 'database_instance' AND job_owner = 'CAPMON'
      AND job_name LIKE 'CAPACITY_EXPORT_%' AND step_name = 'export_warnings'
      AND output IS NOT NULL
),
r AS (
    SELECT target_name, end_time, str_split(run, '|') AS p FROM j WHERE starts_with(run, '|')
)
SELECT target_name, upper(strftime(end_time, '%d-%b-%Y %H:%M:%S')) AS job_time,
       nullif(trim(p[2], ' '), '') AS exception,
       nullif(trim(p[3], ' '), '') AS statistic_type,
       nullif(trim(p[4], ' '), '') AS statistic_name,
       nullif(trim(p[5], ' '), '') AS instance,
       nullif(trim(p[6], ' '), '') AS error_value,
       nullif(trim(p[7], ' '), '') AS error_percent,
       nullif(trim(p[8], ' '), '') AS threshold_value,
       nullif(trim(p[9], ' '), '') AS threshold_percent
FROM r ORDER BY target_name, end_time DESC
