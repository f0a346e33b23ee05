SELECT trial_id, step, split, score AS threshold, tp AS true_positives, fp AS false_positives,
    tp / nullif(positives, 0) AS recall, fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS precision,
    row_number() OVER (PARTITION BY trial_id, step, split ORDER BY 2 * tp / (tp + fp + positives) DESC, score DESC) = 1
        AS best_f1
FROM score_steps
