-- uses: normalize_names
SELECT match_key, iso3_code AS iso3, label_en, line_no,
       count(*) OVER same_key AS row_count,
       count(DISTINCT iso3_code) OVER same_key AS key_count
FROM country_codes JOIN normalize_names ON name = label_en
WHERE match_key IS NOT NULL
WINDOW same_key AS (PARTITION BY match_key)
QUALIFY line_no = max(line_no) OVER same_key
