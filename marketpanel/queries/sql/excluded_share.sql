-- uses: resolve_countries
SELECT market_year,
       ifnull(sum(value) FILTER (iso3 IS NOT NULL), 0) * 60000 AS resolved_kg,
       ifnull(sum(value) FILTER (status = 'excluded'), 0) * 60000 AS excluded_kg,
       ifnull(sum(value), 0) * 60000 - resolved_kg - excluded_kg AS unresolved_kg,
       if(sum(value) > 0, (excluded_kg + unresolved_kg)::DOUBLE / (sum(value) * 60000)::DOUBLE, NULL)
           AS left_out_share
FROM coffee_observations LEFT JOIN resolve_countries ON source_name = country_name
WHERE attribute_description = 'Domestic Consumption' AND market_year BETWEEN 1960 AND 2035
GROUP BY market_year
