-- uses: read_observation_exports malformed_export_lines
WITH files AS (SELECT DISTINCT snapshot_date, source, file_no FROM export_lines
               WHERE source = 'observations'),
sound AS (SELECT snapshot_date, file_no, count(*) AS records, sum(value) AS value_sum
          FROM read_observation_exports GROUP BY ALL),
broken AS (SELECT snapshot_date, source, file_no, count(*) AS faults
           FROM malformed_export_lines GROUP BY ALL),
refused AS (SELECT DISTINCT snapshot_date, source, file_no, true AS is_refused
            FROM check_export_columns)
SELECT snapshot_date, file_no, is_refused IS NULL AS is_accepted, ifnull(records, 0) AS record_count,
       ifnull(faults, 0) AS malformed_count, value_sum
FROM files NATURAL LEFT JOIN sound NATURAL LEFT JOIN broken NATURAL LEFT JOIN refused
