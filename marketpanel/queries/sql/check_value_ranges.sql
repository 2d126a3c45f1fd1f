-- uses: coffee_candidates population_candidates
SELECT 'fact_coffee' AS table_name, iso3, market_year AS year, 'negative_production' AS rule,
       production_kg AS found
FROM coffee_candidates WHERE production_kg < 0
UNION SELECT 'fact_coffee', iso3, market_year, 'negative_consumption', domestic_consumption_kg
FROM coffee_candidates WHERE domestic_consumption_kg < 0
UNION SELECT 'fact_coffee', iso3, market_year, 'year_range', market_year
FROM coffee_candidates WHERE market_year NOT BETWEEN 1960 AND 2035
UNION SELECT 'fact_population', iso3, year, 'year_range', year
FROM population_candidates WHERE year NOT BETWEEN 1960 AND 2035
UNION SELECT 'fact_population', iso3, year, 'negative_population', min(population)
FROM population_candidates WHERE population < 0 GROUP BY iso3, year
