-- uses: canonical_headers
WITH required(source, names) AS (VALUES
    ('observations', ['Country_Name', 'Market_Year', 'Attribute_Description', 'Value']),
    ('codes', ['iso3', 'country_name']),
    ('population', ['Country Code']),
    ('overrides', ['source_name', 'iso3', 'action'])),
files AS (SELECT DISTINCT snapshot_date, source, file_no FROM export_lines)
SELECT *, 'missing_column' AS problem
FROM (SELECT files.*, unnest(names) AS column_name FROM files JOIN required USING (source)
      EXCEPT SELECT snapshot_date, source, file_no, column_name FROM canonical_headers)
UNION ALL
SELECT snapshot_date, source, file_no, column_name, 'repeated_column'
FROM canonical_headers WHERE column_name <> '' GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT *, NULL, NULL, 'missing_file'
FROM (SELECT snapshot_date, unnest((SELECT list(source) FROM required)) FROM files
      EXCEPT SELECT snapshot_date, source FROM files)
