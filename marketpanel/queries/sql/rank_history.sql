-- uses: rankings_by_year
SELECT as_of_year, rank::INT AS rank, iso3, latest_year, composite
FROM rankings_by_year
WHERE rank <= 3 AND as_of_year >= 1990 AND as_of_year IN (SELECT market_year FROM load_fact_coffee)
