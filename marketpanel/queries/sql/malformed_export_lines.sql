-- uses: export_data_lines
SELECT snapshot_date, source, file_no, line_no, reason, line_text
FROM export_data_lines WHERE reason IS NOT NULL
