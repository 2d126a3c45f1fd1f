-- uses: audit_country_codes name_match_coverage population_aggregate_rows
FROM (
    SELECT count(*) AS observation_rows,
           (SELECT count(*) FROM population_wide) AS population_rows,
           (SELECT count(*) FROM country_codes) AS code_rows,
           count(DISTINCT country_name) AS names,
           count(DISTINCT unit_description) AS units,
           count(DISTINCT attribute_description) AS attributes,
           min(market_year)::BIGINT AS first_year,
           max(market_year)::BIGINT AS last_year,
           (SELECT count(DISTINCT (a.country_code, a.country_name)) FROM audit_country_codes a)
               AS code_pairs,
           (SELECT count(DISTINCT (a.country_code, a.country_name)) FROM audit_country_codes a
            WHERE is_correct) AS code_pairs_correct,
           (SELECT count(*) FROM name_match_coverage WHERE is_hit) AS name_hits,
           (SELECT count(*) FROM population_aggregate_rows) AS aggregate_rows
    FROM coffee_observations)
UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
