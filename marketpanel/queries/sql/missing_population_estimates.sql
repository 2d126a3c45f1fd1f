-- uses: consumption_per_capita
SELECT c.iso3, c.year, known.year AS population_year, known.population AS known_population,
       domestic_consumption_kg::DOUBLE / known.population AS estimated_kg_per_capita,
       c.year = max(c.year) OVER (PARTITION BY c.iso3) AS is_latest
FROM consumption_per_capita c
ASOF LEFT JOIN (FROM load_fact_population WHERE population > 0) known
  ON known.iso3 = c.iso3 AND c.year > known.year
QUALIFY ifnull(c.population, 0) = 0
