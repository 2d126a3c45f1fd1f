-- uses: resolve_countries
SELECT source_name, count(*) AS row_count
FROM resolve_countries JOIN coffee_observations ON country_name = source_name
WHERE status = 'excluded' GROUP BY source_name
