-- uses: rankings_by_year
SELECT iso3, pcgrowth_score, headroom_score, size_score, population_score, composite
FROM rankings_by_year WHERE is_current
