-- uses: load_dim_country load_fact_coffee load_fact_population
SELECT iso3, country_name, continent, year, domestic_consumption_kg, population,
       domestic_consumption_kg::DOUBLE / nullif(population, 0) AS kg_per_capita
FROM (SELECT *, market_year AS year FROM load_fact_coffee)
JOIN load_dim_country USING (iso3)
LEFT JOIN load_fact_population USING (iso3, year)
