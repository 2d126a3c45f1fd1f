-- uses: resolve_countries
SELECT source_name, r.iso3, line_no, key_count, count(*) AS row_count
FROM resolve_countries r JOIN normalize_names ON name = source_name
JOIN label_lookup USING (match_key) JOIN coffee_observations ON country_name = source_name
WHERE status = 'exact' AND key_count > 1 GROUP BY ALL
