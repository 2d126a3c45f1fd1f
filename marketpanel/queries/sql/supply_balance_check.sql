-- uses: load_fact_coffee
SELECT iso3, market_year, domestic_consumption_kg,
       ifnull(beginning_stocks_kg, 0) + ifnull(production_kg, 0) + ifnull(imports_kg, 0)
           - ifnull(exports_kg, 0) - ifnull(ending_stocks_kg, 0) AS residual_kg,
       domestic_consumption_kg - residual_kg AS gap_kg,
       5 - list_count([beginning_stocks_kg, production_kg, imports_kg, exports_kg,
                       ending_stocks_kg])::INT AS missing_measures
FROM load_fact_coffee WHERE gap_kg <> 0
