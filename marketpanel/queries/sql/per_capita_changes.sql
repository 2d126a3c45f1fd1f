-- uses: consumption_per_capita
-- Each known consumption per person beside that of five calendar years earlier.
SELECT now.*, past.domestic_consumption_kg AS past_kg, past.population AS past_population,
       past.kg_per_capita AS past_per_capita,
       now.kg_per_capita / nullif(past.kg_per_capita, 0) - 1 AS growth
FROM consumption_per_capita now
LEFT JOIN consumption_per_capita past ON past.iso3 = now.iso3 AND past.year + 5 = now.year
WHERE now.kg_per_capita IS NOT NULL
