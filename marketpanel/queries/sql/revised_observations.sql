-- uses: stream_latest_values
-- The observations with each revised cell's rows replaced by its current revision.
SELECT country_name, market_year, attribute_description, value
FROM coffee_observations
ANTI JOIN stream_latest_values USING (country_name, market_year, attribute_description)
UNION ALL
SELECT country_name, market_year, attribute_description, value FROM stream_latest_values
