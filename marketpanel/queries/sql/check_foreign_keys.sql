-- uses: coffee_candidates population_candidates load_dim_country
SELECT table_name, iso3, count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM (SELECT 'fact_coffee' AS table_name, iso3, market_year AS year FROM coffee_candidates
      UNION ALL SELECT 'fact_population', iso3, year FROM population_candidates)
ANTI JOIN load_dim_country USING (iso3)
GROUP BY ALL
