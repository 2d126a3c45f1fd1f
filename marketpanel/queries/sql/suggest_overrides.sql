-- uses: unresolved_names_gate normalize_names label_lookup
SELECT source_name,
       (row_number() OVER (PARTITION BY source_name ORDER BY distance, label_key))::INT AS rank,
       iso3, label_en, distance
FROM (SELECT source_name, iso3, label_en, l.match_key AS label_key,
             levenshtein(k.match_key, l.match_key)::INT AS distance
      FROM unresolved_names_gate JOIN normalize_names k ON name = source_name
      JOIN label_lookup l ON iso3 IS NOT NULL AND levenshtein(k.match_key, l.match_key) <= 2)
QUALIFY rank <= 3
