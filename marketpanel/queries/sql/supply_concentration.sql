-- uses: load_fact_coffee
SELECT market_year, count(*) AS producer_count, sum(production_kg) AS world_production_kg,
       min(iso3) FILTER (place = 1) AS first_iso3, min(iso3) FILTER (place = 2) AS second_iso3,
       sum(share) FILTER (place <= 2) AS top2_share, sum(share * share) AS concentration
FROM (SELECT *, production_kg::DOUBLE / (sum(production_kg) OVER w)::DOUBLE AS share,
             row_number() OVER (w ORDER BY production_kg DESC, iso3) AS place
      FROM load_fact_coffee WHERE production_kg > 0 WINDOW w AS (PARTITION BY market_year))
GROUP BY market_year
