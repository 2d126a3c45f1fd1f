-- uses: export_data_lines
SELECT snapshot_date, cell['source_name'] AS source_name, cell['action'] AS action,
       if(action = 'map', cell['iso3'], NULL) AS iso3, cell['note'] AS note
FROM export_data_lines
WHERE source = 'overrides' AND reason IS NULL
  AND source_name IS NOT NULL AND action IN ('map', 'exclude')
QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, source_name
                               ORDER BY action, file_no DESC, line_no DESC)
