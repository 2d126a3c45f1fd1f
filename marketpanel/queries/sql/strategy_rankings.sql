-- uses: cohorts_by_year
-- The whole ranking under each saved strategy.
SELECT *, row_number() OVER (PARTITION BY strategy_id ORDER BY composite DESC, iso3) AS rank
FROM (SELECT *, (w_growth * pcgrowth_score + w_headroom * headroom_score
                 + w_size * size_score + w_population * population_score)
                / ifnull(nullif(w_growth + w_headroom + w_size + w_population, 0), 1) AS composite
      FROM cohorts_by_year JOIN ranking_strategies USING (min_population) WHERE is_current)
