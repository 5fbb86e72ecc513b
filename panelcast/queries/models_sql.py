"""DuckDB reference SQL for the only query in ``models`` that needs no solver."""

from __future__ import annotations

from panelcast.queries.features_sql import TRAINING_ROWS

BASELINE_ERRORS = f"""
WITH split_rows AS ({TRAINING_ROWS}),
predictions AS (
    SELECT predictor, shots, CASE predictor
        WHEN 'train_mean' THEN (SELECT avg(shots) FROM split_rows WHERE split = 'train')
        WHEN 'shots_rolling_5' THEN shots_rolling_5
        WHEN 'shots_rolling_10' THEN shots_rolling_10
        ELSE prev_shots_per_game END AS prediction
    FROM (VALUES ('train_mean'), ('shots_rolling_5'), ('shots_rolling_10'),
                 ('prev_shots_per_game')) predictors(predictor)
    LEFT JOIN split_rows ON split = 'test')
SELECT predictor, count(shots) AS test_rows,
       avg(prediction) FILTER (shots IS NOT NULL) AS mean_prediction,
       sqrt(avg((shots - prediction) ** 2)) AS rmse
FROM predictions GROUP BY predictor"""
