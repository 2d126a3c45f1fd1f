-- uses: strategy_rankings
SELECT iso3, count(*) AS strategy_count, count(*) FILTER (rank <= 3) AS top3_count,
       min(rank) AS best_rank, max(rank) AS worst_rank, avg(rank) AS mean_rank
FROM strategy_rankings GROUP BY iso3
