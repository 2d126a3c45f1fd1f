WITH coffee_observations AS (FROM coffee_revisions)
SELECT source_name, status, iso3, count(DISTINCT revision_id) AS revision_count,
       min(received_at) AS first_received
FROM coffee_revisions JOIN ({{resolve_countries}}) ON source_name IS NOT DISTINCT FROM country_name
GROUP BY ALL
