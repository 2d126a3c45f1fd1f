-- uses: read_observation_exports
-- Each cell's value in each snapshot.
SELECT snapshot_date, country_name, market_year, attribute_description, sum(ifnull(value, 0)) AS value
FROM read_observation_exports
WHERE country_name IS NOT NULL AND market_year IS NOT NULL AND attribute_description IS NOT NULL
GROUP BY ALL
