-- uses: load_fact_coffee revised_observations
WITH merged AS (WITH coffee_observations AS (FROM revised_observations) FROM ({{load_fact_coffee}}))
SELECT iso3, market_year,
       CASE WHEN stored.iso3 IS NULL THEN 'inserted' WHEN merged.iso3 IS NULL THEN 'removed'
            WHEN stored IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged' END AS change,
       merged.* EXCLUDE (iso3, market_year)
FROM load_fact_coffee stored FULL JOIN merged USING (iso3, market_year)
