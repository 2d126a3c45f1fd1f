-- uses: market_growth
SELECT now.iso3, now.year, now.consumption, past.consumption AS base_consumption,
       (now.consumption::DOUBLE / nullif(past.consumption, 0)::DOUBLE) ** 0.2 - 1 AS calendar_cagr,
       now.cagr_5y AS row_cagr,
       now.year - lag(now.year, 5) OVER (PARTITION BY now.iso3 ORDER BY now.year) AS row_span
FROM market_growth now
LEFT JOIN market_growth past ON past.iso3 = now.iso3 AND past.year + 5 = now.year
