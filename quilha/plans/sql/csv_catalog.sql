-- CSV files per landing folder with the table each loads into and its physical lines.
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       lower(replace(regexp_extract(path, '([^/]*)$', 1), '.csv', '')) AS table_name,
       COUNT(*) AS lines
FROM landing_lines
WHERE suffix(path, '.csv')
GROUP BY 1, 2, 3
