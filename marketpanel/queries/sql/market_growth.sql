-- uses: load_fact_coffee
WITH numbered AS (
    SELECT iso3, market_year, domestic_consumption_kg AS kg,
           row_number() OVER (PARTITION BY iso3 ORDER BY market_year) AS n
    FROM load_fact_coffee)
SELECT now.iso3, now.market_year AS year, now.kg AS consumption, past.kg AS consumption_5y_ago,
       (now.kg::DOUBLE / nullif(past.kg, 0)::DOUBLE) ** 0.2 - 1 AS cagr_5y
FROM numbered now LEFT JOIN numbered past ON past.iso3 = now.iso3 AND past.n = now.n - 5
