-- One row per filled year cell.
SELECT country_code AS iso3, substr(heading, 2)::INT AS year, trunc(people)::BIGINT AS population
FROM (UNPIVOT population_wide ON COLUMNS('^y[0-9]+$') INTO NAME heading VALUE people)
