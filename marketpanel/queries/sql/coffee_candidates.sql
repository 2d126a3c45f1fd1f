-- uses: resolve_countries
-- The would-be rows of the supply and demand fact.
SELECT iso3, market_year,
       sum(kg) FILTER (attribute_description = 'Production') AS production_kg,
       sum(kg) FILTER (attribute_description = 'Imports') AS imports_kg,
       sum(kg) FILTER (attribute_description = 'Exports') AS exports_kg,
       sum(kg) FILTER (attribute_description = 'Domestic Consumption') AS domestic_consumption_kg,
       sum(kg) FILTER (attribute_description = 'Beginning Stocks') AS beginning_stocks_kg,
       sum(kg) FILTER (attribute_description = 'Ending Stocks') AS ending_stocks_kg
FROM (SELECT *, coalesce(value, 0) * 60000 AS kg FROM coffee_observations)
JOIN resolve_countries ON source_name = country_name
WHERE iso3 IS NOT NULL AND market_year IS NOT NULL
GROUP BY ALL
HAVING coalesce(production_kg, imports_kg, exports_kg, domestic_consumption_kg,
                beginning_stocks_kg, ending_stocks_kg) IS NOT NULL
