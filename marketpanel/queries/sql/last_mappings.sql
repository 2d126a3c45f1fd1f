-- The mapping that decides each name.
SELECT source_name, iso3, line_no,
       EXISTS (FROM country_codes WHERE iso3_code = iso3) AS is_listed
FROM country_overrides
WHERE action = 'map'
QUALIFY line_no = max(line_no) OVER (PARTITION BY source_name)
