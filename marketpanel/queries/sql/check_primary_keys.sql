-- uses: population_cells
SELECT table_name, entity, year, attribute,
       if(is_incomplete, 'null_key', 'repeated') AS problem, count(*) AS row_count
FROM (SELECT 'coffee_observations' AS table_name, country_name AS entity, market_year AS year,
             attribute_description AS attribute,
             entity IS NULL OR year IS NULL OR attribute IS NULL AS is_incomplete
      FROM coffee_observations
      UNION ALL SELECT 'country_codes', iso3_code, NULL, NULL, iso3_code IS NULL FROM country_codes
      UNION ALL SELECT 'population_wide', iso3, year, NULL, iso3 IS NULL FROM population_cells)
GROUP BY table_name, entity, year, attribute, is_incomplete
HAVING is_incomplete OR count(*) > 1
