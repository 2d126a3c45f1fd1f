-- uses: cohorts_by_year
-- The whole ranking under the default strategy as of each year.
SELECT *, row_number() OVER (PARTITION BY as_of_year ORDER BY composite DESC, iso3) AS rank
FROM (SELECT *, 0.40 * pcgrowth_score + 0.30 * headroom_score
                + 0.15 * size_score + 0.15 * population_score AS composite
      FROM cohorts_by_year WHERE min_population = 20000000)
