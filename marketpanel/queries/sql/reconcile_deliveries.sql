-- uses: read_observation_exports read_code_exports read_override_exports malformed_export_lines
WITH keys AS (
    WITH coffee_observations AS (FROM read_observation_exports),
         country_codes AS (SELECT country_name AS label_en FROM read_code_exports)
    FROM ({{normalize_names}})),
labels AS (
    SELECT snapshot_date, match_key, iso3 AS by_label, true AS is_hit
    FROM read_code_exports JOIN keys ON name = country_name
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, match_key
                                   ORDER BY file_no DESC, line_no DESC)),
rules AS (
    SELECT snapshot_date, source_name AS country_name, action, iso3 AS target,
           EXISTS (FROM read_code_exports c WHERE c.snapshot_date = r.snapshot_date AND c.iso3 = r.iso3)
               AS is_listed
    FROM read_override_exports r),
names AS (
    SELECT DISTINCT snapshot_date, country_name, target,
           CASE WHEN action = 'exclude' THEN 'excluded'
                WHEN by_label IS NOT NULL THEN 'exact'
                WHEN is_hit OR action IS NULL THEN 'unresolved'
                WHEN is_listed THEN 'override' ELSE 'invalid_override' END AS status
    FROM read_observation_exports LEFT JOIN keys ON name = country_name
    LEFT JOIN labels USING (snapshot_date, match_key)
    LEFT JOIN rules USING (snapshot_date, country_name)),
days AS (
    SELECT snapshot_date FROM export_lines
    EXCEPT SELECT snapshot_date FROM check_export_columns
    EXCEPT SELECT snapshot_date FROM malformed_export_lines),
items AS (
    SELECT snapshot_date, status, NULL::VARCHAR AS source_name, count(country_name) AS name_count,
           NULL::VARCHAR AS bad_target
    FROM (SELECT *, unnest(['exact', 'override']) AS status FROM days)
    LEFT JOIN names USING (snapshot_date, status) GROUP BY snapshot_date, status
    UNION ALL
    SELECT snapshot_date, status, country_name, 1, if(status = 'invalid_override', target, NULL)
    FROM names SEMI JOIN days USING (snapshot_date) WHERE status NOT IN ('exact', 'override'))
SELECT *, bool_and(status IN ('exact', 'override', 'excluded')) OVER (PARTITION BY snapshot_date)
           AS gate_passed
FROM items
