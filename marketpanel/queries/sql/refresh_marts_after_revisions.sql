-- uses: market_scorecard revised_observations
WITH fresh AS (WITH coffee_observations AS (FROM revised_observations) FROM ({{market_scorecard}}))
SELECT fresh.* EXCLUDE (country_name, continent),
       stale.latest_year AS previous_year, stale.market_size_kg AS previous_size_kg
FROM fresh LEFT JOIN market_scorecard stale USING (iso3)
