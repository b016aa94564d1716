"""The stock return queries in DuckDB SQL, written for clarity, over the view ``stock_returns``."""


def non_overlapping_count_sql(labels: str, pattern: str) -> str:
    return f"(len(string_split({labels}, {pattern})) - 1)"


def _overlapping_count_sql(labels: str, pattern: str) -> str:
    return f"len([i FOR i IN range(length({labels})) IF substr({labels}, i + 1, length({pattern})) = {pattern}])"


def _context_sql(size: int, gap: int = 0) -> str:
    return " || ".join(
        f"lag(label, {offset}) OVER w" for offset in range(size + gap, gap, -1)
    )


def _prediction_sql(size: int) -> str:
    up_count, down_count = (
        non_overlapping_count_sql("labels", f"late_{size} || '{label}'")
        for label in "+-"
    )
    return f"IF(is_first OR late_{size} IS NULL, NULL, IF({up_count} > {down_count}, '+', '-')) AS w{size}"


WITH_LABELS = f"""
WITH labeled AS (
    SELECT DISTINCT ticker, trade_date, IF(daily_return >= 0 AND NOT isnan(daily_return), '+', '-') AS label,
        IF(isfinite(daily_return), daily_return, 0) AS gain, trade_date >= DATE '2019-01-01' AS is_test
    FROM stock_returns),
days AS (
    SELECT *, is_test AND NOT coalesce(lag(is_test) OVER w, FALSE) AS is_first,
        {_context_sql(2)} AS context_2, {_context_sql(3)} AS context_3, {_context_sql(4)} AS context_4,
        {_context_sql(2, 1)} AS late_2, {_context_sql(3, 1)} AS late_3, {_context_sql(4, 1)} AS late_4
    FROM labeled WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
history AS (
    SELECT ticker, max(trade_date) AS last_date, string_agg(label, '' ORDER BY trade_date) AS labels,
        string_agg(label, '' ORDER BY trade_date) FILTER (NOT is_test) AS training
    FROM labeled GROUP BY ticker),
calls AS (
    SELECT ticker, trade_date, label, gain, is_first, {_prediction_sql(2)}, {_prediction_sql(3)}, {_prediction_sql(4)},
        IF(is_first, NULL, IF(w2 = '+' AND w3 = '+', '+', '-')) AS ensemble, IF(is_first, NULL, '+') AS hold
    FROM days JOIN history USING (ticker) WHERE is_test),
strategy_days AS (FROM calls UNPIVOT INCLUDE NULLS (said FOR strategy IN (w2, w3, w4, ensemble, hold)))
"""

RETURN_LABEL_CONTEXTS = f"""{WITH_LABELS}
SELECT ticker, trade_date, IF(is_test, 'test', 'train') AS period, label, context_2, context_3, context_4 FROM days"""

UP_DAY_SHARES = f"""{WITH_LABELS}
SELECT ticker, count(*) FILTER (label = '+') AS up_days, count(*) FILTER (label = '-') AS down_days,
    up_days / count(*) AS up_share, down_days / count(*) AS down_share
FROM labeled WHERE NOT is_test GROUP BY ticker"""

LABEL_PATTERN_COUNTS = f"""{WITH_LABELS}
SELECT ticker, pattern, {non_overlapping_count_sql("labels", "pattern")} AS disjoint_count,
    {_overlapping_count_sql("labels", "pattern")} AS overlapping_count
FROM (SELECT *, translate(bin(unnest(range(4, 64)))[2:], '01', '-+') AS pattern FROM history)"""

STREAK_REVERSAL_PROBABILITIES = f"""{WITH_LABELS}
, streaks AS (
    SELECT *, repeat(streak_label, streak_length) AS streak, translate(streak_label, '+-', '-+') AS other
    FROM (SELECT *, unnest(['+', '+', '+', '-', '-', '-']) AS streak_label, unnest([1, 2, 3, 1, 2, 3]) AS streak_length
          FROM history WHERE training IS NOT NULL))
SELECT ticker, streak_label, streak_length, {non_overlapping_count_sql("training", "streak || other")} AS reversal_count,
    {non_overlapping_count_sql("training", "streak || streak_label")} AS continuation_count,
    reversal_count / greatest(reversal_count + continuation_count, 1) AS reversal_probability
FROM streaks"""

NEXT_DAY_PREDICTIONS = (
    f"{WITH_LABELS} SELECT ticker, trade_date, label, w2, w3, w4, ensemble FROM calls"
)


def _up_share_sql(size: int) -> str:
    return f"""IF(d.context_{size} IS NULL, NULL, (
        SELECT coalesce(avg((t.label = '+')::INT), 0) FROM days t
        WHERE NOT t.is_test AND t.ticker = d.ticker AND t.context_{size} = d.context_{size})) AS p{size}"""


OUT_OF_SAMPLE_PREDICTIONS = f"""{WITH_LABELS}
SELECT *, ['-', '+'][(p2 > 0.5)::INT + 1] AS w2, ['-', '+'][(p3 > 0.5)::INT + 1] AS w3,
    ['-', '+'][(p4 > 0.5)::INT + 1] AS w4, IF(concat(w2, w3, w4) LIKE '%+%+%', '+', '-') AS ensemble
FROM (SELECT ticker, trade_date, label, {_up_share_sql(2)}, {_up_share_sql(3)}, {_up_share_sql(4)} FROM days d WHERE is_test)"""


def _scorecard_sql(predictions_sql: str) -> str:
    return f"""
    SELECT ticker, predictor, count(*) AS test_days,
        count(*) FILTER (said || label = '++') AS tp, count(*) FILTER (said || label = '+-') AS fp,
        count(*) FILTER (said || label = '--') AS tn, count(*) FILTER (said || label = '-+') AS fn,
        100 * (tp + tn) / test_days AS accuracy_pct,
        100 * tp / nullif(tp + fp, 0) AS precision_pos_pct, 100 * tn / nullif(tn + fn, 0) AS precision_neg_pct,
        100 * tp / nullif(tp + fn, 0) AS tpr_pct, 100 * tn / nullif(tn + fp, 0) AS tnr_pct
    FROM ({predictions_sql}) UNPIVOT INCLUDE NULLS (said FOR predictor IN (w2, w3, w4, ensemble)) GROUP BY 1, 2"""


PREDICTOR_SCORECARD = _scorecard_sql(NEXT_DAY_PREDICTIONS)

OUT_OF_SAMPLE_SCORECARD = _scorecard_sql(OUT_OF_SAMPLE_PREDICTIONS)

STRATEGY_VALUE_PATHS = f"""{WITH_LABELS}
SELECT ticker, strategy, trade_date, coalesce(said = '+', FALSE) AS invested,
    100 * product(IF(invested, 1 + gain, 1)) OVER (PARTITION BY ticker, strategy ORDER BY trade_date) AS account_value
FROM strategy_days"""

STRATEGY_DRAWDOWNS = f"""{WITH_LABELS}
SELECT ticker, strategy, count(*) FILTER (invested) AS invested_days, count(*) FILTER (bought) AS entry_count,
    max(100 * (1 - account_value / peak)) AS max_drawdown_pct,
    stddev_samp(IF(invested, gain, 0)) FILTER (day_no > 1) AS daily_sd
FROM (
    SELECT *, max(account_value) OVER w AS peak, invested AND NOT lag(invested, 1, FALSE) OVER w AS bought,
        row_number() OVER w AS day_no
    FROM ({STRATEGY_VALUE_PATHS}) JOIN labeled USING (ticker, trade_date)
    WINDOW w AS (PARTITION BY ticker, strategy ORDER BY trade_date))
GROUP BY 1, 2"""

STRATEGY_RESULTS = f"""{WITH_LABELS}
SELECT ticker, strategy, count(*) AS test_days,
    IF(strategy = 'hold', NULL, 100 * count(*) FILTER (said = label) / count(*)) AS accuracy_pct,
    100 * product(IF(said = '+', 1 + gain, 1)) AS final_value
FROM strategy_days GROUP BY 1, 2"""

BEST_WINDOW_STRATEGY = f"""
WITH results AS ({STRATEGY_RESULTS})
SELECT ticker, b.strategy AS best_strategy, b.accuracy_pct AS best_accuracy_pct, b.final_value AS best_value,
    e.final_value AS ensemble_value, h.final_value AS hold_value, best_value / nullif(hold_value, 0) AS ratio_to_hold
FROM (SELECT DISTINCT ON (ticker) * FROM results WHERE strategy LIKE 'w_' ORDER BY accuracy_pct DESC, strategy) b
JOIN (FROM results WHERE strategy = 'ensemble') e USING (ticker)
JOIN (FROM results WHERE strategy = 'hold') h USING (ticker)"""
