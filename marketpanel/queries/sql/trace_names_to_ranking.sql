-- uses: resolve_countries load_dim_country market_scorecard per_capita_growth cohort_scores
SELECT source_name, iso3,
       CASE WHEN status = 'excluded' THEN 'excluded'
            WHEN status IN ('unresolved', 'invalid_override') THEN 'unresolved'
            WHEN iso3 NOT IN (SELECT iso3 FROM load_dim_country) THEN 'rejected_country'
            WHEN card.iso3 IS NULL THEN 'no_facts'
            WHEN card.population IS NULL THEN 'no_population'
            WHEN card.population < 20000000 THEN 'below_floor' ELSE 'ranked' END AS fate,
       latest_year, card.population, rank,
       if(rank IS NOT NULL, per_capita_growth_5y IS NULL OR kg_per_capita IS NULL, NULL)
           AS scored_on_unknowns
FROM resolve_countries LEFT JOIN market_scorecard card USING (iso3)
LEFT JOIN per_capita_growth USING (iso3)
LEFT JOIN (SELECT iso3, row_number() OVER (ORDER BY composite DESC, iso3) AS rank FROM cohort_scores)
USING (iso3)
