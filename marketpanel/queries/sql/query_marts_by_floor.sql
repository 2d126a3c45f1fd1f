-- uses: market_scorecard per_capita_growth
SELECT min_population, iso3, card.country_name, card.continent, card.population, market_size_kg,
       kg_per_capita, size_score, growth_score, population_score, per_capita_growth_5y
FROM market_scorecard card LEFT JOIN per_capita_growth USING (iso3)
JOIN (SELECT unnest([5, 20, 50, 100])::BIGINT * 1000000 AS min_population)
  ON card.population >= min_population
