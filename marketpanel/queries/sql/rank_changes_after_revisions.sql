-- uses: rankings_by_year revised_observations
WITH was AS (FROM rankings_by_year WHERE is_current),
now AS (WITH coffee_observations AS (FROM revised_observations)
        FROM ({{rankings_by_year}}) WHERE is_current)
SELECT iso3, was.rank AS rank_before, now.rank AS rank_after,
       was.composite AS composite_before, now.composite AS composite_after,
       CASE WHEN ifnull(was.rank, 13) > 12 THEN 'entered' WHEN ifnull(now.rank, 13) > 12 THEN 'left'
            ELSE 'stayed' END AS change
FROM was FULL JOIN now USING (iso3)
WHERE was.rank <= 12 OR now.rank <= 12
