-- uses: snapshot_cells
WITH plausible AS (FROM snapshot_cells WHERE market_year BETWEEN 1960 AND 2035),
watermarks AS (
    SELECT snapshot_date, max(max(market_year)) OVER (
               ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM plausible GROUP BY snapshot_date)
SELECT country_name, market_year, attribute_description,
       arg_max(value, snapshot_date) AS value, max(snapshot_date) AS loaded_from
FROM plausible JOIN watermarks USING (snapshot_date)
WHERE market_year >= ifnull(watermark, 0)
GROUP BY ALL
