-- uses: strategy_rankings
SELECT strategy_id, rank::INT AS rank, iso3, country_name, composite
FROM strategy_rankings WHERE rank <= 12
