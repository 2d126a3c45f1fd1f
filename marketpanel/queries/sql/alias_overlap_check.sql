-- uses: resolve_countries
SELECT iso3, market_year, count(DISTINCT country_name) AS name_count,
       min(country_name) AS first_name, max(country_name) AS last_name, count(*) AS row_count
FROM coffee_observations JOIN resolve_countries ON source_name = country_name
WHERE iso3 IS NOT NULL AND market_year IS NOT NULL
GROUP BY ALL HAVING name_count > 1
