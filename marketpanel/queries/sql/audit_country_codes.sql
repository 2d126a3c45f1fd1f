SELECT country_code, country_name, line_no, label_en,
       ifnull(lower(country_name) = lower(label_en), false) AS is_correct
FROM (SELECT DISTINCT country_code, country_name FROM coffee_observations)
LEFT JOIN country_codes ON iso2_code = country_code
