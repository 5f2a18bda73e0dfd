-- Lines of the master zone, unparsed.
SELECT dir_name, file_name, line_no, line
FROM archive_lines
WHERE zone = 'raw'
