-- DuckDB has no compatibility decomposition, so the cases that matter here are spelt out:
-- full-width letters, the no-break space and two ligatures.
WITH decomposed AS (
    SELECT name, array_to_string([
               CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
                    WHEN unicode(c) = 160 THEN ' '
                    WHEN c = 'ﬁ' THEN 'fi'
                    WHEN c = 'ﬂ' THEN 'fl'
                    WHEN unicode(c) < 128 THEN c
                    ELSE '' END
               FOR c IN string_split(strip_accents(name), '')], '') AS plain
    FROM (SELECT country_name AS name FROM coffee_observations
          UNION SELECT label_en FROM country_codes)
    WHERE name IS NOT NULL)
SELECT name, nullif(trim(regexp_replace(lower(plain), '[^a-z0-9]+', ' ', 'g')), '') AS match_key
FROM decomposed
