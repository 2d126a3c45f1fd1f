-- uses: cohort_scores
SELECT * EXCLUDE (composite) FROM cohort_scores c
WHERE NOT EXISTS (
    FROM cohort_scores r
    WHERE r.pcgrowth_score >= c.pcgrowth_score AND r.headroom_score >= c.headroom_score
      AND r.size_score >= c.size_score AND r.population_score >= c.population_score
      AND (r.pcgrowth_score > c.pcgrowth_score OR r.headroom_score > c.headroom_score
           OR r.size_score > c.size_score OR r.population_score > c.population_score))
