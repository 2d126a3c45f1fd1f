WITH cells AS (
    SELECT 'coffee_observations' AS table_name, [*COLUMNS(*)] AS texts
    FROM (SELECT COLUMNS(*)::VARCHAR FROM coffee_observations)
    UNION ALL SELECT 'country_codes', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM country_codes)
    UNION ALL SELECT 'country_overrides', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM country_overrides)
    UNION ALL SELECT 'population_wide', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM population_wide))
SELECT table_name, column_name, position, count(texts) AS row_count,
       count(texts) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       min(if(is_text, NULL, text)::DECIMAL(38, 4)) AS lowest,
       max(if(is_text, NULL, text)::DECIMAL(38, 4)) AS highest,
       max(if(is_text, length(text), NULL))::INT AS max_length
FROM (SELECT table_name, column_name, ordinal_position AS position, data_type = 'VARCHAR' AS is_text,
             texts, texts[ordinal_position] AS text
      FROM information_schema.columns LEFT JOIN cells USING (table_name)
      WHERE table_name IN ('coffee_observations', 'country_codes', 'country_overrides',
                           'population_wide'))
GROUP BY ALL
