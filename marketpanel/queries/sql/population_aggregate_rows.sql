SELECT country_name, country_code
FROM population_wide ANTI JOIN country_codes ON iso3_code = country_code
