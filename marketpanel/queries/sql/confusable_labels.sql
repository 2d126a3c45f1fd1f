-- uses: label_lookup
SELECT a.match_key AS key_a, b.match_key AS key_b, a.iso3 AS iso3_a, b.iso3 AS iso3_b,
       levenshtein(key_a, key_b)::INT AS distance
FROM label_lookup a JOIN label_lookup b ON a.match_key < b.match_key AND a.iso3 <> b.iso3
WHERE abs(length(key_a) - length(key_b)) <= 2 AND distance <= 2
