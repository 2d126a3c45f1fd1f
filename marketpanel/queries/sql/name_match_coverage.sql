-- uses: normalize_names label_lookup
SELECT name AS source_name, match_key,
       EXISTS (FROM label_lookup l WHERE l.match_key = k.match_key) AS is_hit
FROM normalize_names k
WHERE name IN (SELECT country_name FROM coffee_observations)
