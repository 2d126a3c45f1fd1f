-- uses: export_data_lines
SELECT snapshot_date, file_no, line_no, cell['iso3'] AS iso3, cell['country_name'] AS country_name,
       cell['iso2'] AS iso2, cell['continent'] AS continent, cell['region'] AS region
FROM export_data_lines WHERE source = 'codes' AND reason IS NULL
