-- uses: check_export_columns
-- Each data line of the accepted files: its non-empty cells by column name, and what is wrong with it.
WITH layouts AS (
    SELECT snapshot_date, source, file_no, list(column_name ORDER BY position) AS names,
           list(column_name) FILTER (is_year) AS years
    FROM canonical_headers ANTI JOIN check_export_columns USING (snapshot_date, source, file_no)
    GROUP BY ALL),
lines AS (
    SELECT *, map_from_entries([(pair[1], pair[2]) FOR pair IN list_zip(names, fields)
                                IF pair[1] <> '' AND pair[2] <> '']) AS cell,
           if(source = 'observations', ['Market_Year', 'Value'], years) AS numbers
    FROM export_fields JOIN layouts USING (snapshot_date, source, file_no) WHERE NOT is_header)
SELECT snapshot_date, source, file_no, line_no, line_text, cell, years,
       CASE WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN list_bool_or([
                cell[name] NOT IN ('NA', 'N/A', 'NaN', 'null') AND NOT regexp_full_match(cell[name],
                    if(name = 'Market_Year', '[0-9]{1,4}', '-?[0-9]{1,15}([.][0-9]{1,4})?'))
                FOR name IN numbers]) THEN 'bad_number' END AS reason
FROM lines
