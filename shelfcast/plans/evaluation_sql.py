"""DuckDB reference queries for ``plans.evaluation`` with default settings."""

from shelfcast.functions.metrics_sql import DEMAND_SEGMENT, ERROR_METRICS
from shelfcast.plans.service_sql import SERVING_GATE

USABLE_SCORES = """
SELECT * REPLACE (greatest(prediction, 0) AS prediction), prediction < 0 AS floored
FROM backtest_scores WHERE isfinite(actual) AND actual >= 0 AND isfinite(prediction)"""

FOLD_METRICS = f"""
WITH measured AS (
    SELECT trial_no, fold, count(*) AS usable, count(*) FILTER (floored) AS floored,
           min(forecast_origin_date) AS first_origin, max(forecast_origin_date) AS last_origin, {ERROR_METRICS}
    FROM ({USABLE_SCORES}) GROUP BY trial_no, fold
)
SELECT trial_no, fold, coalesce(usable, 0) AS row_count, total - row_count AS bad_rows,
       coalesce(floored, 0) AS floored_rows, first_origin, last_origin, mae, rmse, wape
FROM (SELECT trial_no, fold, count(*) AS total FROM backtest_scores GROUP BY ALL)
LEFT JOIN measured USING (trial_no, fold)"""

SEGMENT_METRICS = f"""
SELECT trial_no, fold, {DEMAND_SEGMENT} AS segment, count(*) AS row_count, {ERROR_METRICS},
       avg(actual) AS mean_actual, avg(prediction) AS mean_prediction, avg(prediction - actual) AS bias
FROM ({USABLE_SCORES}) JOIN backtest_trials USING (trial_no) GROUP BY ALL"""

TRIAL_LEADERBOARD = f"""
WITH summaries AS (
    SELECT * FROM backtest_trials JOIN (
        SELECT trial_no, count(*)::INT AS fold_count, avg(mae) AS mae, stddev_pop(mae) AS mae_std,
               avg(rmse) AS rmse, stddev_pop(rmse) AS rmse_std,
               CASE WHEN bool_and(wape IS NOT NULL) THEN avg(wape) END AS wape,
               CASE WHEN bool_and(wape IS NOT NULL) THEN stddev_pop(wape) END AS wape_std
        FROM ({FOLD_METRICS}) WHERE row_count > 0 GROUP BY trial_no) USING (trial_no)
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY experiment ORDER BY round(mae, 8), round(rmse, 8), trial_id, trial_no)
              )::INT AS rank_no
    FROM summaries
)
SELECT own.trial_no, own.experiment, own.trial_id, own.fold_count, own.mae, own.mae_std, own.rmse, own.rmse_std,
       own.wape, own.wape_std,
       100 * (baseline.mae - own.mae) / nullif(baseline.mae, 0) AS improvement_vs_baseline_pct,
       100 * (incumbent.mae - own.mae) / nullif(incumbent.mae, 0) AS improvement_vs_incumbent_pct, own.rank_no,
       own.rank_no IS NOT DISTINCT FROM (
           SELECT min(rank_no) FROM ranked WHERE experiment = own.experiment AND trial_no <> baseline_no
       ) AS is_candidate
FROM ranked own
LEFT JOIN summaries baseline ON baseline.trial_no = own.baseline_no
LEFT JOIN summaries incumbent ON incumbent.trial_no = own.incumbent_no"""

FOLD_WINS = f"""
WITH folds AS (SELECT * FROM ({FOLD_METRICS}) WHERE row_count > 0),
wins AS (
    SELECT own.trial_no, count(baseline.mae)::INT AS folds_compared,
           (count(*) FILTER (round(own.mae, 8) < round(baseline.mae, 8)))::INT AS folds_won,
           first(own.fold ORDER BY round(own.mae, 8) DESC, own.fold) AS worst_fold,
           first(own.mae ORDER BY round(own.mae, 8) DESC, own.fold) AS worst_fold_mae
    FROM folds own JOIN backtest_trials USING (trial_no)
    LEFT JOIN folds baseline ON baseline.trial_no = baseline_no AND baseline.fold = own.fold GROUP BY own.trial_no
),
segments AS (
    SELECT trial_no, avg(mae) FILTER (segment = 'zero') AS zero_mae, avg(mae) FILTER (segment = 'low_1_5') AS low_mae,
           avg(mae) FILTER (segment = 'medium_6_to_p95') AS medium_mae,
           avg(mae) FILTER (segment = 'high_above_p95') AS high_mae
    FROM ({SEGMENT_METRICS}) GROUP BY trial_no
)
SELECT * FROM wins JOIN segments USING (trial_no)"""

BEST_PER_FAMILY = f"""
SELECT experiment, model_family, (count(*) OVER kin)::INT AS trial_count, trial_no, params_json, mae, rmse
FROM ({TRIAL_LEADERBOARD}) JOIN backtest_trials USING (trial_no, experiment)
WINDOW kin AS (PARTITION BY experiment, model_family)
QUALIFY row_number() OVER (kin ORDER BY round(mae, 8), round(rmse, 8), trial_no) = 1"""

LAST_FOLD_ERRORS = f"""
SELECT *, abs(prediction - actual) AS absolute_error FROM ({USABLE_SCORES})
QUALIFY fold = max(fold) OVER (PARTITION BY trial_no)"""

WORST_PREDICTIONS = f"""
SELECT trial_no,
       (row_number() OVER (PARTITION BY trial_no ORDER BY absolute_error DESC, sku_id, forecast_origin_date))::INT
           AS rank_no,
       fold, sku_id, forecast_origin_date, actual, prediction, absolute_error
FROM ({LAST_FOLD_ERRORS}) QUALIFY rank_no <= 10"""

WORST_SKUS = f"""
SELECT trial_no,
       (row_number() OVER (PARTITION BY trial_no ORDER BY round(sum(absolute_error), 6) DESC, sku_id))::INT AS rank_no,
       fold, sku_id, count(*) AS row_count, sum(absolute_error) AS total_absolute_error
FROM ({LAST_FOLD_ERRORS}) GROUP BY trial_no, fold, sku_id QUALIFY rank_no <= 10"""

EXPERIMENT_COMPARISON = f"""
SELECT trial_no, experiment, trial_id, params_json,
       CASE WHEN fold_count = 1 THEN 'single_holdout' ELSE 'expanding_folds' END AS protocol,
       mae, CASE WHEN fold_count > 1 THEN mae_std END AS mae_std, rmse, wape, improvement_vs_baseline_pct,
       CASE WHEN experiment < (SELECT max(experiment) FROM backtest_trials) THEN 'historical_record'
            WHEN is_candidate THEN 'final_candidate' ELSE 'reference_or_rejected' END AS decision
FROM ({TRIAL_LEADERBOARD}) JOIN backtest_trials USING (trial_no, experiment, trial_id)
WHERE fold_count > 1 OR trial_no IN (SELECT trial_no FROM ({BEST_PER_FAMILY}))"""

PREDICTION_PARITY = """
WITH scores AS (SELECT DISTINCT trial_no, fold, sku_id, forecast_origin_date, prediction FROM backtest_scores),
reruns AS (SELECT trial_no, fold, sku_id, forecast_origin_date, prediction AS a, true AS in_rerun
           FROM scores JOIN backtest_trials USING (trial_no) WHERE rerun_of IS NOT NULL),
originals AS (SELECT backtest_trials.trial_no, fold, sku_id, forecast_origin_date, prediction AS b, true AS in_original
              FROM scores JOIN backtest_trials ON scores.trial_no = rerun_of),
pairs AS (SELECT *, in_rerun AND in_original AS paired, CASE WHEN isfinite(a) AND isfinite(b) THEN abs(a - b) END AS d
          FROM reruns FULL JOIN originals USING (trial_no, fold, sku_id, forecast_origin_date))
SELECT trial_no, fold, count(*) FILTER (paired) AS paired_rows, count(*) FILTER (in_original IS NULL) AS only_rerun,
       count(*) FILTER (in_rerun IS NULL) AS only_original,
       count(*) FILTER (paired AND coalesce(d > 1e-6, true)) AS beyond_serving,
       count(*) FILTER (paired AND coalesce(d > 1e-5, true)) AS beyond_export,
       count(*) FILTER (paired AND coalesce(d > 1e-5 + 1e-5 * abs(b), true)) AS beyond_replay, max(d) AS max_difference
FROM pairs GROUP BY trial_no, fold"""

BACKTEST_REPRODUCIBILITY = f"""
WITH folds AS ({FOLD_METRICS}),
reruns AS (SELECT trial_no, fold, folds AS a FROM folds JOIN backtest_trials USING (trial_no)
           WHERE rerun_of IS NOT NULL),
originals AS (SELECT backtest_trials.trial_no, fold, folds AS b
              FROM folds JOIN backtest_trials ON folds.trial_no = rerun_of),
pairs AS (SELECT * FROM reruns FULL JOIN originals USING (trial_no, fold))
SELECT own.trial_no, fold, own.rerun_of, a.mae AS mae, b.mae AS original_mae,
       coalesce(own.params_json = original.params_json, false) AS same_params,
       coalesce(a.row_count = b.row_count, false) AS same_rows,
       coalesce(a.first_origin = b.first_origin AND a.last_origin = b.last_origin, false) AS same_bounds,
       coalesce(abs(a.mae - b.mae) <= 1e-8 AND abs(a.rmse - b.rmse) <= 1e-8 AND abs(a.wape - b.wape) <= 1e-8, false)
           AS same_metrics,
       same_params AND same_rows AND same_bounds AND same_metrics AS reproduced
FROM pairs JOIN backtest_trials own USING (trial_no)
LEFT JOIN backtest_trials original ON original.trial_no = own.rerun_of"""

CANDIDATE_QUALITY_GATE = f"""
WITH evidence AS (
    SELECT trial_no, avg(mae) AS mae, sum(bad_rows) AS bad_rows,
           string_agg(fold, ' ' ORDER BY fold) FILTER (row_count > 0) = 'fold_1 fold_2 fold_3 fold_4' AS complete
    FROM ({FOLD_METRICS}) GROUP BY trial_no
),
checks AS (
    SELECT trials.trial_no, own.mae AS candidate_mae, baseline.mae AS baseline_mae,
           coalesce(wins.folds_won, 0) AS folds_won,
           coalesce(len(feature_order) > 0 AND list_unique(feature_order) = len(feature_order)
                    AND NOT list_contains(feature_order, ''), false) AS feature_schema,
           coalesce(own.bad_rows, 0) + coalesce(baseline.bad_rows, 0) = 0 AS scores_valid,
           coalesce(round(own.mae, 8) < round(baseline.mae, 8), false) AS beats_baseline,
           coalesce(own.complete AND baseline.complete, false) AS complete_folds,
           complete_folds AND wins.folds_won >= 3 AS enough_wins, test_set_used IS FALSE AS pretest_only
    FROM backtest_trials trials
    LEFT JOIN evidence own ON own.trial_no = trials.trial_no
    LEFT JOIN evidence baseline ON baseline.trial_no = baseline_no
    LEFT JOIN ({FOLD_WINS}) wins ON wins.trial_no = trials.trial_no
    WHERE trials.trial_no <> baseline_no
)
SELECT *, feature_schema AND scores_valid AND beats_baseline AND enough_wins AND pretest_only AS passed FROM checks"""

PROMOTION_REVIEW = f"""
WITH evidence AS (
    SELECT model_version, champion_version, stage, mae, shape,
           coalesce(quality.passed, false) AS good, coalesce(benchmarks.passed, false) AS fast
    FROM model_bundles
    LEFT JOIN ({TRIAL_LEADERBOARD}) USING (trial_no)
    LEFT JOIN ({CANDIDATE_QUALITY_GATE}) quality USING (trial_no)
    LEFT JOIN (SELECT trial_no, list(concat_ws(' ', fold, row_count, first_origin, last_origin) ORDER BY fold) AS shape
               FROM ({FOLD_METRICS}) GROUP BY trial_no) USING (trial_no)
    LEFT JOIN (SELECT model_version, last(passed ORDER BY finished_at, load_test_id) AS passed
               FROM ({SERVING_GATE}) GROUP BY model_version) benchmarks USING (model_version)
)
SELECT own.model_version, own.champion_version, own.mae AS candidate_mae, champion.mae AS champion_mae,
       CASE WHEN NOT own.good THEN 'quality_gate_failed' WHEN NOT own.fast THEN 'serving_gate_failed'
            WHEN own.stage = 'production' THEN 'already_production' WHEN own.champion_version IS NULL THEN 'eligible'
            WHEN (champion.good AND champion.fast) IS NOT TRUE THEN 'fallback_not_ready'
            WHEN own.shape <> champion.shape THEN 'different_folds'
            WHEN round(own.mae, 8) > round(champion.mae, 8) THEN 'worse_than_champion' ELSE 'eligible' END AS decision
FROM evidence own LEFT JOIN evidence champion ON champion.model_version = own.champion_version"""
