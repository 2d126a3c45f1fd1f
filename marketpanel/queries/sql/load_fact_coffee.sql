-- uses: coffee_candidates load_dim_country
SELECT * FROM coffee_candidates
WHERE iso3 IN (SELECT iso3 FROM load_dim_country) AND market_year BETWEEN 1960 AND 2035
  AND coalesce(production_kg, 0) >= 0 AND coalesce(domestic_consumption_kg, 0) >= 0
