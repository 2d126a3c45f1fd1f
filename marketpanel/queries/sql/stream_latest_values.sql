-- uses: cell_revisions
SELECT country_name, market_year, attribute_description, revision_id, published_at, value,
       count(*) OVER cell AS revision_count
FROM cell_revisions
WINDOW cell AS (PARTITION BY country_name, market_year, attribute_description)
QUALIFY 1 = row_number() OVER (cell ORDER BY published_at DESC, revision_id DESC)
