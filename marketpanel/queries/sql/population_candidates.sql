-- uses: population_cells resolve_countries
-- The would-be rows of the population fact, spare copies included.
SELECT * FROM population_cells WHERE iso3 IN (SELECT iso3 FROM resolve_countries)
