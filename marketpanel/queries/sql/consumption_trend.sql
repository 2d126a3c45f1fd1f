-- uses: global_trend
SELECT year, world_consumption_kg,
       round_even(world_consumption_kg::DOUBLE / 1e9 * 100, 0) / 100 AS million_tonnes
FROM global_trend WHERE year >= 1990 ORDER BY year
