-- uses: market_scorecard global_trend per_capita_growth
SELECT 'core.dim_country' AS table_name, count(*) AS row_count FROM load_dim_country
UNION ALL SELECT 'core.fact_coffee', count(*) FROM load_fact_coffee
UNION ALL SELECT 'core.fact_population', count(*) FROM load_fact_population
UNION ALL SELECT 'marts.consumption_per_capita', count(*) FROM consumption_per_capita
UNION ALL SELECT 'marts.market_growth', count(*) FROM market_growth
UNION ALL SELECT 'marts.market_scorecard', count(*) FROM market_scorecard
UNION ALL SELECT 'marts.global_trend', count(*) FROM global_trend
UNION ALL SELECT 'marts.per_capita_growth', count(*) FROM per_capita_growth
