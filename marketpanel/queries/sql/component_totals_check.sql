SELECT country_name, market_year,
       sum(value) FILTER (attribute_description = 'Production') AS total,
       sum(value) FILTER (attribute_description IN (
           'Arabica Production', 'Robusta Production', 'Other Production')) AS components,
       total - components AS gap
FROM coffee_observations WHERE country_name IS NOT NULL AND market_year IS NOT NULL
GROUP BY country_name, market_year HAVING gap <> 0
