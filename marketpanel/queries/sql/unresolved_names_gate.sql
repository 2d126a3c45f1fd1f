-- uses: resolve_countries last_mappings
SELECT r.source_name, status, if(status = 'invalid_override', m.iso3, NULL) AS bad_target,
       count(*) AS row_count, min(market_year) AS first_year, max(market_year) AS last_year
FROM resolve_countries r
JOIN coffee_observations ON country_name IS NOT DISTINCT FROM r.source_name
LEFT JOIN last_mappings m ON m.source_name = r.source_name
WHERE status IN ('unresolved', 'invalid_override')
GROUP BY ALL
