-- uses: per_capita_changes
SELECT iso3, country_name, continent, population, past_per_capita AS per_capita_5y_ago,
       kg_per_capita AS per_capita_now, growth AS per_capita_growth_5y
FROM per_capita_changes QUALIFY year = max(year) OVER (PARTITION BY iso3)
