SELECT published_at::DATE AS published_on, count(DISTINCT revision_id) AS revision_count,
       count(*) - revision_count AS repeat_count,
       count(DISTINCT revision_id) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_count,
       count(DISTINCT country_name) AS name_count, max(received_at) AS last_received
FROM coffee_revisions GROUP BY published_on
