-- uses: strategy_rankings
WITH voters AS (
    SELECT min(strategy_id) AS strategy_id, w_size + w_population - w_growth - w_headroom AS lean
    FROM ranking_strategies WHERE w_growth + w_headroom + w_size + w_population > 0
    GROUP BY min_population, w_growth, w_headroom, w_size, w_population),
votes AS (
    SELECT *, composite / nullif(max(composite) OVER (PARTITION BY strategy_id), 0) AS fit
    FROM strategy_rankings JOIN voters USING (strategy_id)),
fits AS (
    SELECT iso3, country_name,
           ifnull(sum(fit) FILTER (lean >= 0) / (SELECT count(*) FROM voters WHERE lean >= 0), 0)
               AS size_fit,
           ifnull(sum(fit) FILTER (lean <= 0) / (SELECT count(*) FROM voters WHERE lean <= 0), 0)
               AS growth_fit
    FROM votes GROUP BY iso3, country_name),
by_size AS (FROM fits ORDER BY size_fit DESC, iso3 LIMIT 1),
by_growth AS (FROM fits ANTI JOIN by_size USING (iso3) ORDER BY growth_fit DESC, iso3 LIMIT 1),
anchor AS (FROM fits ANTI JOIN by_size USING (iso3) ANTI JOIN by_growth USING (iso3)
           ORDER BY least(size_fit, growth_fit) DESC, iso3 LIMIT 1)
SELECT 'size' AS role, * FROM by_size
UNION ALL SELECT 'growth', * FROM by_growth
UNION ALL SELECT 'anchor', * FROM anchor
