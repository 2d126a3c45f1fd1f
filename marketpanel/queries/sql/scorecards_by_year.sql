-- uses: consumption_per_capita market_growth
-- The scorecard as of each year, from the facts up to that year.
WITH standing AS (
    SELECT as_of_year, iso3, country_name, continent, year AS latest_year,
           consumption AS market_size_kg, kg_per_capita, population, cagr_5y
    FROM consumption_per_capita JOIN market_growth USING (iso3, year)
    JOIN (SELECT unnest(range(min(year), max(year) + 1))::INT AS as_of_year FROM market_growth)
      ON year <= as_of_year
    QUALIFY year = max(year) OVER (PARTITION BY as_of_year, iso3)),
bounds AS (
    SELECT as_of_year,
           min(market_size_kg) AS size_from, max(market_size_kg) - size_from AS size_span,
           min(ifnull(cagr_5y, 0)) AS rate_from, max(ifnull(cagr_5y, 0)) - rate_from AS rate_span,
           min(population) AS people_from, max(population) - people_from AS people_span
    FROM standing GROUP BY as_of_year)
SELECT standing.*,
       (market_size_kg - size_from)::DOUBLE / nullif(size_span, 0)::DOUBLE AS size_score,
       (ifnull(cagr_5y, 0) - rate_from) / nullif(rate_span, 0) AS growth_score,
       (population - people_from) / nullif(people_span, 0) AS population_score
FROM standing JOIN bounds USING (as_of_year)
