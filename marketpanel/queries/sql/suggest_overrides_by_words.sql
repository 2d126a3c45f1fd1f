-- uses: unresolved_names_gate normalize_names label_lookup
WITH wanted AS (SELECT source_name, list_distinct(string_split(match_key, ' ')) AS words
                FROM unresolved_names_gate JOIN normalize_names ON name = source_name
                WHERE match_key IS NOT NULL),
     titles AS (SELECT *, list_distinct(string_split(match_key, ' ')) AS title
                FROM label_lookup WHERE iso3 IS NOT NULL)
SELECT source_name,
       (row_number() OVER (PARTITION BY source_name ORDER BY len(title), match_key))::INT AS rank,
       iso3, label_en, (len(title) - len(words))::INT AS extra_words
FROM wanted JOIN titles ON list_has_all(title, words)
QUALIFY rank <= 3
