-- uses: load_fact_coffee
SELECT iso3, count(*) AS year_count, max(x) AS last_year, exp(regr_slope(y, x)) AS growth_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 5)) AS projected_kg
FROM (SELECT iso3, market_year AS x, ln(domestic_consumption_kg) AS y
      FROM load_fact_coffee WHERE domestic_consumption_kg > 0)
GROUP BY iso3 HAVING count(*) >= 3
