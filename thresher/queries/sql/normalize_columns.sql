SELECT lower(header) AS column_name, header, count(DISTINCT file_name) AS files,
    count(DISTINCT file_name) FILTER (namesakes > 1) AS clashing_files
FROM (
    SELECT *, count(*) OVER (PARTITION BY file_name, lower(header)) AS namesakes
    FROM (SELECT file_name, unnest(headers) AS header FROM extract_headers)
)
GROUP BY header
