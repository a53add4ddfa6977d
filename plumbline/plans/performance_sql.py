"""DuckDB SQL implementations of the realized performance reports."""

from plumbline.plans import shared_sql as sql

_LABEL_DELAY_DAYS = "(epoch_us(arrived_at) - epoch_us(logged_at)) / 86400e6"
_SCORE_BIN = "least(floor(10 * prob), 9)::int"

ATTACH_LABELS = f"""
WITH known AS (
    FROM loan_outcomes WHERE defaulted IN (0, 1) AND arrived_at <= (SELECT max(logged_at) FROM prediction_log)
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY arrived_at DESC, outcome_id DESC) = 1)
SELECT DISTINCT prediction_id, logged_at, defaulted AS label, arrived_at, {_LABEL_DELAY_DAYS} AS delay_days
FROM prediction_log LEFT JOIN known USING (prediction_id)"""

LABEL_COVERAGE = f"""
WITH earliest AS (
    SELECT prediction_id, min(arrived_at) AS arrived_at FROM loan_outcomes WHERE defaulted IN (0, 1) GROUP BY ALL),
delays AS (
    SELECT DISTINCT prediction_id, {sql.WEEK} AS week_start, {_LABEL_DELAY_DAYS} AS delay
    FROM prediction_log LEFT JOIN earliest USING (prediction_id))
SELECT week_start, count(*) AS n_predictions, count(delay) AS n_labelled, n_labelled / n_predictions AS labelled_share,
       {sql.count_if("delay <= 45")} AS n_within_45, median(delay) AS median_delay, max(delay) AS max_delay
FROM delays GROUP BY week_start"""

CLASSIFICATION_INPUT = f"""
SELECT row_id, {sql.FEATURE_LIST}, prob, if(defaulted IN (0, 1), defaulted, NULL) AS target,
       if({sql.HAS_VALID_SCORE}, (prob >= 0.4)::int, NULL) AS prediction
FROM baseline_scores"""

ROC_AUC = f"""
WITH {sql.LABELLED_SIDES},
versioned AS (SELECT * REPLACE (coalesce(model_version, 'unknown') AS model_version) FROM labelled_sides)
SELECT side, model_version, positives::bigint AS n_positive, n - n_positive AS n_negative, auc AS roc_auc
FROM {sql.auc("versioned", "side, model_version")}"""

CONFUSION_MATRIX = f"""
WITH {sql.LABELLED_SIDES}
SELECT side, actual, predicted, {sql.count_if("defaulted = actual AND (prob >= 0.4)::int = predicted")} AS n_rows,
       n_rows / nullif(count(prob), 0) AS row_share
FROM (FROM {sql.SIDES}, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
LEFT JOIN labelled_sides USING (side) GROUP BY side, actual, predicted"""

CLASS_REPORT = f"""
WITH {sql.LABELLED_SIDES},
counts AS (
    SELECT side, label, nullif(count(prob), 0) AS n, {sql.count_if("defaulted = label")} AS support,
           {sql.count_if("(prob >= 0.4)::int = label")} AS called,
           {sql.count_if("(prob >= 0.4)::int = label AND defaulted = label")} AS hits,
           {sql.count_if("(prob >= 0.4)::int = defaulted")} AS correct
    FROM (FROM {sql.SIDES}, (VALUES (0), (1)) l(label)) LEFT JOIN labelled_sides USING (side) GROUP BY ALL)
SELECT side, label, support, support / n AS class_share, hits / nullif(called, 0) AS precision,
       hits / nullif(support, 0) AS recall, 2 * hits / nullif(called + support, 0) AS f1, correct / n AS accuracy
FROM counts"""

QUALITY_BY_FEATURE = f"""
WITH {sql.LABELLED_SIDES},
spanned AS (
    SELECT *, min(v) OVER (PARTITION BY feature) AS lo, max(v) OVER (PARTITION BY feature) AS hi
    FROM {sql.cells("labelled_sides", keep="side, prob, defaulted")})
SELECT side, feature,
       CASE WHEN v IS NULL THEN -1 WHEN lo = hi THEN 0 ELSE least(floor(10 * (v - lo) / (hi - lo)), 9) END::int AS bin,
       {sql.CONFUSION_COUNTS}
FROM spanned GROUP BY ALL"""

ROC_CURVE = f"""
WITH {sql.LABELLED_SIDES}
SELECT DISTINCT side, prob AS threshold, sum(defaulted) OVER above::bigint AS tp,
       sum(1 - defaulted) OVER above::bigint AS fp, tp / nullif(sum(defaulted) OVER whole, 0) AS tpr,
       fp / nullif(sum(1 - defaulted) OVER whole, 0) AS fpr
FROM labelled_sides WINDOW whole AS (PARTITION BY side), above AS (PARTITION BY side ORDER BY prob DESC)"""

PR_CURVE = f"""
WITH {sql.PREDICTIONS}
SELECT DISTINCT month_start, prob AS threshold, count(*) OVER above AS n_flagged,
       sum(defaulted) OVER above::bigint AS tp,
       tp / n_flagged AS precision, tp / nullif(sum(defaulted) OVER (PARTITION BY month_start), 0) AS recall
FROM labelled WINDOW above AS (PARTITION BY month_start ORDER BY prob DESC)"""

CLASS_SEPARATION = f"""
WITH {sql.LABELLED_SIDES}
SELECT grid.side, label, bin::int AS bin, {sql.count_if(f"prob IS NOT NULL AND {_SCORE_BIN} = bin")} AS n_rows,
       n_rows / nullif(count(prob), 0) AS class_share
FROM (FROM {sql.SIDES}, (VALUES (0), (1)) l(label), range(10) b(bin)) grid
LEFT JOIN labelled_sides ON labelled_sides.side = grid.side AND defaulted = label GROUP BY grid.side, label, bin"""

CALIBRATION_CHECK = f"""
WITH {sql.PREDICTIONS},
usual AS (SELECT {_SCORE_BIN} AS bin, avg(defaulted) AS baseline_rate FROM {sql.LABELLED_BASELINE} GROUP BY ALL)
SELECT *, default_rate - baseline_rate AS rate_change
FROM (SELECT month_start, {_SCORE_BIN} AS bin, count(*) AS n_labelled, avg(prob) AS mean_prob,
             avg(defaulted) AS default_rate
      FROM labelled GROUP BY ALL)
LEFT JOIN usual USING (bin)"""

BROKER_PERFORMANCE = f"""
WITH {sql.PREDICTIONS},
counts AS (SELECT broker_id AS sender, {sql.CONFUSION_COUNTS} FROM labelled GROUP BY ALL)
SELECT broker_id, n AS n_labelled, positives / n AS default_rate, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, auc AS roc_auc,
       (SELECT auc FROM {sql.auc("(SELECT *, 0 AS everyone FROM labelled)", "everyone")}) AS overall_auc
FROM {sql.auc("labelled", "broker_id")} JOIN counts ON sender IS NOT DISTINCT FROM broker_id"""

BACKTEST_ESTIMATES = f"""
WITH RECURSIVE {sql.CALIBRATED_PROBABILITIES}, {sql.PREDICTIONS}
SELECT month_start, e.n AS n_predictions, r.n AS n_labelled, e.auc AS estimated_auc, r.auc AS realized_auc,
       e.auc - r.auc AS auc_error, abs(auc_error) <= 0.02 AS within_tolerance
FROM {sql.auc("predictions JOIN chances USING (prob)", "month_start", "q")} e
JOIN {sql.auc("labelled", "month_start")} r USING (month_start)"""

MODEL_QUALITY_GATE = f"""
WITH scores AS (SELECT model_version, defaulted, {sql.LOG_ODDS} AS log_odds FROM {sql.TRAINABLE}, model_registry),
means AS (SELECT model_version, avg(1 / (1 + exp(-log_odds))) AS mean_prob FROM scores GROUP BY ALL)
SELECT model_version, coalesce(n, 0) AS n_records, mean_prob, auc AS roc_auc, coalesce(auc >= 0.8, false) AS passed
FROM model_registry LEFT JOIN means USING (model_version)
LEFT JOIN {sql.auc("scores", "model_version", score="log_odds")} USING (model_version)"""
