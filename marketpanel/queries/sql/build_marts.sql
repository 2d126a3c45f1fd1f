-- uses: market_scorecard global_trend per_capita_growth
SELECT 'consumption_per_capita' AS mart, count(*) AS row_count, count(x) AS filled_count,
       min(x) AS lowest, max(x) AS highest
FROM (SELECT kg_per_capita AS x FROM consumption_per_capita)
UNION ALL SELECT 'market_growth', count(*), count(x), min(x), max(x)
FROM (SELECT cagr_5y AS x FROM market_growth)
UNION ALL SELECT 'market_scorecard', count(*), count(x), min(x), max(x)
FROM (SELECT market_size_kg::DOUBLE AS x FROM market_scorecard)
UNION ALL SELECT 'global_trend', count(*), count(x), min(x), max(x)
FROM (SELECT world_consumption_kg::DOUBLE AS x FROM global_trend)
UNION ALL SELECT 'per_capita_growth', count(*), count(x), min(x), max(x)
FROM (SELECT per_capita_growth_5y AS x FROM per_capita_growth)
