-- The distinct revisions that name a cell.
SELECT DISTINCT * FROM coffee_revisions
WHERE country_name IS NOT NULL AND market_year IS NOT NULL AND attribute_description IS NOT NULL
