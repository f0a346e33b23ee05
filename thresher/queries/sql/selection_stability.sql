SELECT project_name, feature, count(*) AS runs_offered, count(*) FILTER (kept) AS runs_kept,
    runs_kept / runs_offered AS kept_share
FROM verdicts GROUP BY project_name, feature
