-- uses: scorecards_by_year per_capita_changes
-- The four scores as of each year, at each of the usual population floors.
WITH cohort AS (
    SELECT card.*, min_population, ifnull(change.growth, 0) AS g, ifnull(card.kg_per_capita, 0) AS p
    FROM scorecards_by_year card
    ASOF LEFT JOIN per_capita_changes change ON change.iso3 = card.iso3 AND as_of_year >= change.year
    JOIN (SELECT unnest([5, 20, 50, 100])::BIGINT * 1000000 AS min_population)
      ON card.population >= min_population)
SELECT as_of_year, min_population, iso3, country_name, latest_year,
       ifnull((g - min(g) OVER w) / nullif(max(g) OVER w - min(g) OVER w, 0), 0) AS pcgrowth_score,
       1 - ifnull((p - min(p) OVER w) / nullif(max(p) OVER w - min(p) OVER w, 0), 0) AS headroom_score,
       ifnull(size_score, 0) AS size_score, ifnull(population_score, 0) AS population_score,
       as_of_year = (SELECT max(as_of_year) FROM scorecards_by_year) AS is_current
FROM cohort WINDOW w AS (PARTITION BY as_of_year, min_population)
