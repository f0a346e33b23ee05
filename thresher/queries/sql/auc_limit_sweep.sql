WITH steps AS (
    SELECT * FROM logged WHERE workflow = 'elimination'
), limits AS (
    SELECT range::INT AS limit_pct FROM range(80, 96)
), chosen AS (
    SELECT limit_pct, run_id, max(step) AS step FROM limits, steps
    WHERE NOT EXISTS (
        FROM steps AS earlier
        WHERE earlier.run_id = steps.run_id AND earlier.step <= steps.step
            AND (earlier.auc_train >= limit_pct / 100) IS NOT TRUE
    )
    GROUP BY ALL
), judged AS (
    SELECT limit_pct, auc_valid,
        (SELECT count(DISTINCT feature) FROM weak_entries AS weak WHERE weak.run_id = chosen.run_id
            AND weak.step < chosen.step)
            AS dropped
    FROM chosen JOIN steps USING (run_id, step)
)
SELECT limit_pct, (SELECT count(DISTINCT run_id) FROM steps) AS runs, count(dropped) AS runs_passing,
    avg(dropped) AS mean_dropped, avg(auc_valid) AS mean_auc_valid
FROM limits LEFT JOIN judged USING (limit_pct) GROUP BY limit_pct
