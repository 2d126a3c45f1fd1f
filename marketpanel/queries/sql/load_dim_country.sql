-- uses: resolve_countries
SELECT iso3_code AS iso3, label_en AS country_name, iso2_code AS iso2, continent, region
FROM (FROM country_codes QUALIFY line_no = min(line_no) OVER (PARTITION BY iso3_code))
WHERE iso3_code IN (SELECT iso3 FROM resolve_countries)
  AND label_en IS NOT NULL AND length(iso3_code) <= 6 AND coalesce(length(iso2_code), 0) <= 5
