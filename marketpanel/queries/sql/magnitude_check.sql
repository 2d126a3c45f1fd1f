-- uses: consumption_per_capita
SELECT *, consumption_kg::DOUBLE / population AS kg_per_person,
       kg_per_person BETWEEN 0.125 AND 12.5 AS is_plausible
FROM (SELECT year, sum(domestic_consumption_kg) AS consumption_kg,
             sum(population)::BIGINT AS population
      FROM consumption_per_capita WHERE kg_per_capita IS NOT NULL GROUP BY year)
