SELECT line_no, 'iso3_too_long' AS rule, iso3_code AS found FROM country_codes
WHERE length(iso3_code) > 6
UNION ALL SELECT line_no, 'iso2_too_long', iso2_code FROM country_codes WHERE length(iso2_code) > 5
UNION ALL SELECT line_no, 'iso3_missing', NULL FROM country_codes WHERE iso3_code IS NULL
UNION ALL SELECT line_no, 'name_missing', NULL FROM country_codes WHERE label_en IS NULL
