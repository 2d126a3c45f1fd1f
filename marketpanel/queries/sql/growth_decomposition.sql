-- uses: per_capita_changes
SELECT iso3, year, domestic_consumption_kg - past_kg AS change_kg,
       (population - past_population) * past_per_capita AS population_effect_kg,
       (kg_per_capita - past_per_capita) * population AS adoption_effect_kg
FROM per_capita_changes
QUALIFY year = max(year) OVER (PARTITION BY iso3) AND past_per_capita IS NOT NULL
