-- uses: name_match_coverage label_lookup
-- Every pair that the approximate search should find.
WITH grams AS (
    SELECT DISTINCT match_key, substr(match_key, start, 3) AS gram
    FROM (SELECT match_key, unnest(range(1, length(match_key) - 1)) AS start FROM normalize_names)),
sized AS (SELECT *, count(*) OVER (PARTITION BY match_key) AS size FROM grams)
SELECT source_name, l.match_key AS label_key, iso3,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM name_match_coverage c JOIN sized a ON a.match_key = c.match_key AND NOT is_hit
JOIN sized b ON b.gram = a.gram
JOIN label_lookup l ON l.match_key = b.match_key AND iso3 IS NOT NULL
GROUP BY source_name, label_key, iso3, a.size, b.size
HAVING similarity >= 0.5
