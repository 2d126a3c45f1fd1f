-- uses: resolve_countries attribute_catalog
SELECT iso3, market_year, unit_description, count(*) AS row_count, sum(value) * 60000 AS kg
FROM coffee_observations JOIN resolve_countries ON source_name = country_name
WHERE attribute_description IN (SELECT attribute_description FROM attribute_catalog WHERE is_loaded)
  AND ifnull(unit_description, '') <> '1000 60 KG BAGS'
  AND iso3 IS NOT NULL AND market_year IS NOT NULL
GROUP BY ALL
