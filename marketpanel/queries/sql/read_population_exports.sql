-- uses: export_data_lines
SELECT snapshot_date, file_no, line_no, heading::INT AS year, cell['Country Name'] AS country_name,
       cell['Country Code'] AS country_code,
       trunc(try_cast(cell[heading] AS DECIMAL(24, 4)))::BIGINT AS population
FROM (SELECT *, unnest(years) AS heading FROM export_data_lines WHERE reason IS NULL)
WHERE population IS NOT NULL
