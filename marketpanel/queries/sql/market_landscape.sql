-- uses: market_scorecard per_capita_growth
SELECT iso3, card.country_name, card.continent, kg_per_capita, card.population, per_capita_growth_5y,
       round_even(per_capita_growth_5y * 100 * 10, 0) / 10 AS growth_pct
FROM market_scorecard card JOIN per_capita_growth USING (iso3)
WHERE card.population > 5000000 AND growth_pct IS NOT NULL
