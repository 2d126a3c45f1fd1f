-- uses: export_data_lines
SELECT snapshot_date, file_no, line_no, cell['Country_Code'] AS country_code,
       cell['Country_Name'] AS country_name, try_cast(cell['Market_Year'] AS INT) AS market_year,
       cell['Attribute_Description'] AS attribute_description,
       cell['Unit_Description'] AS unit_description,
       try_cast(cell['Value'] AS DECIMAL(24, 4)) AS value
FROM export_data_lines WHERE source = 'observations' AND reason IS NULL
