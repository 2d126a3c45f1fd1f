SELECT * FROM (
    SELECT code, 'population_only' AS side
    FROM (SELECT country_code AS code FROM population_wide EXCEPT SELECT iso3_code FROM country_codes)
    UNION ALL
    SELECT code, 'register_only'
    FROM (SELECT iso3_code AS code FROM country_codes EXCEPT SELECT country_code FROM population_wide))
WHERE code IS NOT NULL
