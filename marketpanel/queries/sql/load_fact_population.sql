-- uses: population_candidates load_dim_country
SELECT * FROM (SELECT DISTINCT * FROM population_candidates)
WHERE iso3 IN (SELECT iso3 FROM load_dim_country) AND year BETWEEN 1960 AND 2035
QUALIFY count(*) OVER (PARTITION BY iso3, year) = 1 AND population >= 0
