WITH timed AS (
    SELECT file_name, id, timestamp, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
          THEN epoch_us(try_strptime(replace(regexp_replace(timestamp, '\.\d+', ''), 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
               + CAST(rpad(coalesce(regexp_extract(timestamp, '\.(\d+)', 1), ''), 6, '0') AS BIGINT)
     END AS t FROM tweets
)
SELECT t.file_name, t.id, t.timestamp, d.modified_at,
       CAST(epoch_us(d.modified_at) - t.t AS DOUBLE) / 1e6 AS lag_seconds
FROM timed t JOIN drop_files d USING (file_name)
WHERE t.t IS NOT NULL AND epoch_us(d.modified_at) - t.t > 3600000000
