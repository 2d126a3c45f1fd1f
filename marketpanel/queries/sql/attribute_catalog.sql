SELECT attribute_description, unit_description, count(*) AS row_count,
       count(DISTINCT country_name) AS name_count,
       min(market_year) AS first_year, max(market_year) AS last_year,
       ifnull(attribute_description IN ('Production', 'Imports', 'Exports', 'Domestic Consumption',
                                        'Beginning Stocks', 'Ending Stocks'), false) AS is_loaded
FROM coffee_observations GROUP BY attribute_description, unit_description
