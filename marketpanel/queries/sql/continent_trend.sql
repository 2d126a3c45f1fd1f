-- uses: consumption_per_capita global_trend
SELECT year, continent, count(*) AS country_count, sum(domestic_consumption_kg) AS consumption_kg,
       consumption_kg::DOUBLE / nullif(world_consumption_kg, 0)::DOUBLE AS world_share,
       (sum(domestic_consumption_kg) FILTER (c.kg_per_capita IS NOT NULL))::DOUBLE
           / sum(population) FILTER (c.kg_per_capita IS NOT NULL) AS kg_per_capita
FROM consumption_per_capita c JOIN global_trend USING (year)
GROUP BY year, continent, world_consumption_kg
