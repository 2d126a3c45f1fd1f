-- uses: normalize_names label_lookup last_mappings
SELECT source_name,
       CASE status WHEN 'exact' THEN by_label WHEN 'override' THEN by_rule END AS iso3,
       status
FROM (
    SELECT country_name AS source_name, l.iso3 AS by_label, m.iso3 AS by_rule,
           CASE WHEN country_name IN (SELECT source_name FROM country_overrides
                                      WHERE action = 'exclude') THEN 'excluded'
                WHEN l.iso3 IS NOT NULL THEN 'exact'
                WHEN l.match_key IS NOT NULL THEN 'unresolved'
                WHEN m.is_listed THEN 'override'
                WHEN NOT m.is_listed THEN 'invalid_override'
                ELSE 'unresolved' END AS status
    FROM (SELECT DISTINCT country_name FROM coffee_observations)
    LEFT JOIN normalize_names k ON k.name = country_name
    LEFT JOIN label_lookup l ON l.match_key = k.match_key
    LEFT JOIN last_mappings m ON m.source_name = country_name)
