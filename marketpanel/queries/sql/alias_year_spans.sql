SELECT country_name, split_part(country_name, ' (', 1) AS stem,
       min(market_year) AS first_year, max(market_year) AS last_year, count(*) AS row_count
FROM coffee_observations GROUP BY country_name
QUALIFY bool_or(contains(country_name, ' (')) OVER (PARTITION BY stem)
