-- uses: snapshot_cells
WITH steps AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
               FROM snapshot_cells GROUP BY snapshot_date QUALIFY earlier IS NOT NULL),
was AS (SELECT c.* REPLACE (steps.snapshot_date AS snapshot_date)
        FROM snapshot_cells c JOIN steps ON c.snapshot_date = earlier),
now AS (FROM snapshot_cells SEMI JOIN steps USING (snapshot_date))
SELECT snapshot_date, country_name, market_year, attribute_description,
       CASE WHEN was.value IS NULL THEN 'added' WHEN now.value IS NULL THEN 'removed'
            ELSE 'revised' END AS change,
       was.value AS old_value, now.value AS new_value
FROM was FULL JOIN now USING (snapshot_date, country_name, market_year, attribute_description)
WHERE was.value IS DISTINCT FROM now.value
