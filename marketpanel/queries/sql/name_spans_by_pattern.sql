SELECT country_name, min(market_year) AS first_year, max(market_year) AS last_year
FROM coffee_observations
WHERE regexp_matches(country_name, 'Velmorath|Islands|[(](North|South)[)]')
GROUP BY country_name
