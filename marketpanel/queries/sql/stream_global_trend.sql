-- uses: revised_observations
WITH coffee_observations AS (FROM revised_observations) FROM ({{global_trend}})
