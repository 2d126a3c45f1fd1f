-- uses: read_observation_exports read_code_exports read_population_exports read_override_exports
-- uses: malformed_export_lines
WITH keys AS (
    WITH coffee_observations AS (FROM read_observation_exports),
         country_codes AS (SELECT country_name AS label_en FROM read_code_exports)
    FROM ({{normalize_names}})),
labels AS (
    SELECT snapshot_date, match_key, iso3 AS by_label, true AS is_hit
    FROM read_code_exports JOIN keys ON name = country_name
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, match_key
                                   ORDER BY file_no DESC, line_no DESC)),
entries AS (
    SELECT snapshot_date, iso3,
           country_name IS NULL OR length(iso3) > 6 OR ifnull(length(iso2), 0) > 5 AS is_faulty
    FROM read_code_exports
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, iso3 ORDER BY file_no, line_no)),
rules AS (
    SELECT snapshot_date, source_name AS country_name, action, entries.iso3 AS by_rule
    FROM read_override_exports LEFT JOIN entries USING (snapshot_date, iso3)),
names AS (
    SELECT DISTINCT snapshot_date, country_name, if(is_hit, by_label, by_rule) AS iso3
    FROM read_observation_exports LEFT JOIN keys ON name = country_name
    LEFT JOIN labels USING (snapshot_date, match_key)
    LEFT JOIN rules USING (snapshot_date, country_name)
    WHERE action IS DISTINCT FROM 'exclude'),
candidates AS (
    SELECT 'dim' AS kind, * FROM entries SEMI JOIN names USING (snapshot_date, iso3)
    UNION ALL
    SELECT 'coffee', snapshot_date, iso3, market_year NOT BETWEEN 1960 AND 2035
           OR sum(value) FILTER (attribute_description = 'Production') < 0
           OR sum(value) FILTER (attribute_description = 'Domestic Consumption') < 0
    FROM read_observation_exports JOIN names USING (snapshot_date, country_name)
    WHERE market_year IS NOT NULL AND attribute_description IN (
        'Production', 'Imports', 'Exports', 'Domestic Consumption', 'Beginning Stocks', 'Ending Stocks')
    GROUP BY snapshot_date, iso3, market_year
    UNION ALL
    SELECT 'population', snapshot_date, iso3,
           year NOT BETWEEN 1960 AND 2035 OR count(*) > 1 OR min(population) < 0
    FROM (SELECT *, country_code AS iso3 FROM read_population_exports)
    SEMI JOIN names USING (snapshot_date, iso3)
    GROUP BY snapshot_date, iso3, year),
runs AS (
    SELECT snapshot_date,
           CASE WHEN snapshot_date IN (SELECT snapshot_date FROM check_export_columns) THEN 'bad_header'
                WHEN snapshot_date IN (SELECT snapshot_date FROM malformed_export_lines) THEN 'malformed'
                WHEN snapshot_date IN (SELECT snapshot_date FROM names WHERE iso3 IS NULL)
                     THEN 'unresolved'
                WHEN bool_or(is_faulty) THEN 'constraint'
                ELSE 'published' END AS outcome,
           count(*) FILTER (kind = 'dim') AS dim,
           count(*) FILTER (kind = 'coffee') AS coffee,
           count(*) FILTER (kind = 'population') AS population,
           count(DISTINCT iso3) FILTER (kind = 'coffee') AS scorecard
    FROM (SELECT DISTINCT snapshot_date FROM export_lines) LEFT JOIN candidates USING (snapshot_date)
    GROUP BY snapshot_date)
SELECT run.snapshot_date, run.outcome, ifnull(live.dim, 0) AS dim_rows,
       ifnull(live.coffee, 0) AS coffee_rows, ifnull(live.population, 0) AS population_rows,
       ifnull(live.scorecard, 0) AS scorecard_rows
FROM runs run
LEFT JOIN runs live ON live.outcome = 'published' AND live.snapshot_date <= run.snapshot_date
QUALIFY 1 = row_number() OVER (PARTITION BY run.snapshot_date ORDER BY live.snapshot_date DESC)
