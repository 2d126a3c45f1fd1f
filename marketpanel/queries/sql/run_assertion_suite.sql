-- uses: unresolved_names_gate check_primary_keys check_required_fields check_foreign_keys
-- uses: check_value_ranges alias_overlap_check magnitude_check
WITH candidates AS (
    SELECT 'coffee' AS fact, iso3, market_year FROM coffee_candidates
    UNION SELECT 'population', iso3, year FROM population_candidates)
SELECT *, failed_count = 0 AS passed
FROM (
    SELECT 'unresolved_names_gate' AS check_name, count(*) AS checked_count,
           (SELECT count(*) FROM unresolved_names_gate) AS failed_count
    FROM resolve_countries
    UNION ALL
    SELECT 'check_primary_keys',
           count(DISTINCT (country_name, market_year, attribute_description))
           + (SELECT count(DISTINCT [iso3_code]) FROM country_codes)
           + (SELECT count(DISTINCT (iso3, year)) FROM population_cells),
           (SELECT count(*) FROM check_primary_keys)
    FROM coffee_observations
    UNION ALL
    SELECT 'check_required_fields', count(*),
           (SELECT count(DISTINCT line_no) FROM check_required_fields)
    FROM country_codes
    UNION ALL
    SELECT 'check_foreign_keys', count(DISTINCT (fact, iso3)), (SELECT count(*) FROM check_foreign_keys)
    FROM candidates
    UNION ALL
    SELECT 'check_value_ranges', count(*),
           (SELECT count(DISTINCT (table_name, iso3, year)) FROM check_value_ranges)
    FROM candidates
    UNION ALL
    SELECT 'alias_overlap_check', count(DISTINCT (iso3, market_year)),
           (SELECT count(*) FROM alias_overlap_check)
    FROM coffee_observations JOIN resolve_countries ON source_name = country_name
    WHERE iso3 IS NOT NULL AND market_year IS NOT NULL
    UNION ALL
    SELECT 'magnitude_check', count(*), count(*) FILTER (NOT is_plausible) FROM magnitude_check)
