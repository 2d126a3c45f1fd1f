-- uses: load_fact_coffee
SELECT market_year AS year, sum(domestic_consumption_kg) AS world_consumption_kg,
       sum(production_kg) AS world_production_kg
FROM load_fact_coffee GROUP BY ALL
