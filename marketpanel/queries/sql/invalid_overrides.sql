SELECT line_no, source_name, iso3
FROM country_overrides
WHERE action = 'map' AND NOT EXISTS (FROM country_codes WHERE iso3_code = iso3)
