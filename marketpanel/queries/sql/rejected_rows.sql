-- uses: load_fact_coffee population_candidates
SELECT 'dim_country' AS table_name, iso3_code AS iso3, NULL::INT AS year,
       CASE WHEN label_en IS NULL THEN 'name_missing' WHEN length(iso3_code) > 6 THEN 'iso3_too_long'
            ELSE 'iso2_too_long' END AS reason,
       1::BIGINT AS copies
FROM country_codes
WHERE iso3_code IN (SELECT iso3 FROM resolve_countries EXCEPT SELECT iso3 FROM load_dim_country)
QUALIFY line_no = min(line_no) OVER (PARTITION BY iso3_code)
UNION ALL
SELECT 'fact_coffee', iso3, market_year,
       CASE WHEN iso3 NOT IN (SELECT iso3 FROM load_dim_country) THEN 'unknown_country'
            WHEN market_year NOT BETWEEN 1960 AND 2035 THEN 'year_range'
            WHEN production_kg < 0 THEN 'negative_production' ELSE 'negative_consumption' END,
       1
FROM coffee_candidates ANTI JOIN load_fact_coffee USING (iso3, market_year)
UNION ALL
SELECT 'fact_population', iso3, year, ifnull(fault, 'spare_copy'), copies - (fault IS NULL)::INT
FROM (SELECT iso3, year, count(*) AS copies,
             CASE WHEN iso3 NOT IN (SELECT iso3 FROM load_dim_country) THEN 'unknown_country'
                  WHEN count(*) OVER (PARTITION BY iso3, year) > 1 THEN 'conflicting_values'
                  WHEN year NOT BETWEEN 1960 AND 2035 THEN 'year_range'
                  WHEN population < 0 THEN 'negative_population' END AS fault
      FROM population_candidates GROUP BY iso3, year, population)
WHERE fault IS NOT NULL OR copies > 1
