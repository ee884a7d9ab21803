"""The trial-log analyses stated in plain SQL (DuckDB dialect), over a view
named ``trial_log``; the tests compare them with the Spark jobs."""

TRIAL_LOG_CSV_ROUND_TRIP_SQL = "SELECT * FROM trial_log"

BEST_TRIAL_PER_RUN_SQL = """
SELECT run_id, trial_no, logged_at, num_top_features, reg_param, max_iter, p, f1_train, f1_val
FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                   ORDER BY f1_val DESC, logged_at ASC, trial_no ASC) AS r
      FROM trial_log WHERE f1_val IS NOT NULL)
WHERE r = 1"""

TRIAL_CURVES_SQL = """
WITH latest AS (
    SELECT run_id, num_top_features, max_iter, p, reg_param,
           arg_max(f1_val, (logged_at, f1_val)) AS f1_val
    FROM trial_log WHERE f1_val IS NOT NULL
    GROUP BY run_id, num_top_features, max_iter, p, reg_param)
SELECT run_id, num_top_features, max_iter, p, reg_param, f1_val,
       (row_number() OVER (PARTITION BY run_id, num_top_features, max_iter, p
                           ORDER BY reg_param))::INTEGER AS point
FROM latest"""

TRIAL_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM trial_log WHERE runtime_training IS NOT NULL),
long AS (
    SELECT 'num_top_features' AS setting, num_top_features::DOUBLE AS value, runtime_training, f1_val FROM rows
    UNION ALL SELECT 'reg_param', reg_param::DOUBLE, runtime_training, f1_val FROM rows
    UNION ALL SELECT 'max_iter', max_iter::DOUBLE, runtime_training, f1_val FROM rows
    UNION ALL SELECT 'p', p::DOUBLE, runtime_training, f1_val FROM rows)
SELECT setting, value, count(*) AS n_trials, avg(runtime_training) AS mean_fit_s,
       avg(f1_val) AS mean_f1_val
FROM long GROUP BY setting, value"""

TRIALS_TO_RESUME_SQL = """
WITH grid AS (
    SELECT (row_number() OVER (ORDER BY k, r, i, p) - 1)::INTEGER AS trial_no,
           k AS num_top_features, r AS reg_param, i AS max_iter, p
    FROM (SELECT unnest([10, 2000]) AS k) CROSS JOIN (SELECT unnest([0.01, 0.1, 1.0]::DOUBLE[]) AS r)
         CROSS JOIN (SELECT unnest([10, 100]) AS i) CROSS JOIN (SELECT unnest([1, 2]) AS p)),
runs AS (SELECT DISTINCT run_id FROM trial_log),
done AS (SELECT DISTINCT run_id, num_top_features, reg_param, max_iter, p
         FROM trial_log WHERE f1_val IS NOT NULL)
SELECT runs.run_id, g.trial_no, g.num_top_features::INTEGER AS num_top_features,
       g.reg_param, g.max_iter::INTEGER AS max_iter, g.p::INTEGER AS p
FROM runs CROSS JOIN grid g
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = runs.run_id
                  AND d.num_top_features = g.num_top_features AND d.reg_param = g.reg_param
                  AND d.max_iter = g.max_iter AND d.p = g.p)"""
