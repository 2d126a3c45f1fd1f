-- uses: rankings_by_year
SELECT rank::INT AS rank, pick.iso3, as_of_year AS cutoff_year, composite, growth AS later_growth,
       growth > 0 AS grew, median(growth) OVER () AS cohort_median_growth
FROM rankings_by_year pick
LEFT JOIN per_capita_changes later ON later.iso3 = pick.iso3 AND later.year = as_of_year + 5
WHERE as_of_year = (SELECT max(market_year) - 5 FROM load_fact_coffee)
QUALIFY rank <= 12
