-- uses: load_fact_coffee
SELECT iso3, market_year + 1 AS first_missing,
       lead(market_year) OVER (PARTITION BY iso3 ORDER BY market_year) - 1 AS last_missing,
       last_missing - market_year AS missing_years
FROM load_fact_coffee QUALIFY missing_years > 0
