-- uses: cell_revisions
SELECT revision_id, country_name, market_year, attribute_description, value,
       lag(revision_id) OVER cell AS previous_id, lag(value) OVER cell AS previous_value
FROM cell_revisions WHERE value > 0
WINDOW cell AS (PARTITION BY country_name, market_year, attribute_description
                ORDER BY published_at, revision_id)
QUALIFY value >= 30 * previous_value OR 30 * value <= previous_value
