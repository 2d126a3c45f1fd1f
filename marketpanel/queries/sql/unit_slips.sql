-- uses: load_fact_coffee
SELECT iso3, market_year, domestic_consumption_kg,
       median(domestic_consumption_kg::DOUBLE) OVER (PARTITION BY iso3) AS median_kg,
       domestic_consumption_kg::DOUBLE / median_kg AS ratio
FROM load_fact_coffee WHERE domestic_consumption_kg > 0
QUALIFY domestic_consumption_kg >= 30 * median_kg OR 30 * domestic_consumption_kg <= median_kg
