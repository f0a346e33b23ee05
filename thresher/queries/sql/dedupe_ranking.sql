SELECT ranking_id, resolved AS feature,
    (row_number() OVER (PARTITION BY ranking_id ORDER BY min(line_no)))::INT AS rank,
    min(line_no) AS first_line_no, count(*) AS mentions
FROM resolved_names WHERE resolved IS NOT NULL GROUP BY ranking_id, resolved
