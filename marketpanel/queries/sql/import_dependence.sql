-- uses: load_fact_coffee
SELECT iso3, market_year, imports_kg - exports_kg AS net_imports_kg,
       imports_kg::DOUBLE / nullif(domestic_consumption_kg, 0)::DOUBLE AS import_ratio,
       net_imports_kg::DOUBLE / nullif(domestic_consumption_kg, 0)::DOUBLE AS net_import_ratio
FROM load_fact_coffee
