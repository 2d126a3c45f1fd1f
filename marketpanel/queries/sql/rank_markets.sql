-- uses: cohort_scores market_scorecard per_capita_growth
SELECT (row_number() OVER (ORDER BY c.composite DESC, iso3))::INT AS rank, iso3, card.country_name,
       round_even(c.composite * 1000, 0) / 1000 AS composite,
       round_even(per_capita_growth_5y * 100 * 10, 0) / 10 AS growth_pct,
       round_even(kg_per_capita * 100, 0) / 100 AS kg_per_capita,
       market_size_kg, card.population
FROM cohort_scores c JOIN market_scorecard card USING (iso3) LEFT JOIN per_capita_growth USING (iso3)
QUALIFY rank <= 12
