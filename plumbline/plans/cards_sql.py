"""DuckDB reference SQL for the card queries that have a unique expected result, over the ``card_transactions`` view.

Nearest-neighbor searches, iterative models and samples are covered by brute-force comparisons and property checks.
"""

_CELLS = """
cells AS (
    SELECT txn_id, class, column_name, IF(isfinite(raw), raw, NULL) AS value
    FROM (SELECT fraud_class AS class, * REPLACE (fraud_class::DOUBLE AS fraud_class) FROM card_transactions)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (txn_id, class)))))"""

_FEATURES = ("v4", "v11", "v2", "v19", "v27")

_SPLIT = f"""
usable AS (
    SELECT txn_id, fraud_class,
        IF(row_number() OVER (PARTITION BY fraud_class ORDER BY md5(txn_id || '|92'), txn_id)
            <= (3 * count(*) OVER (PARTITION BY fraud_class) + 5) // 10, 'test', 'train') AS split,
        {", ".join(_FEATURES)}
    FROM card_transactions WHERE fraud_class IN (0, 1) AND {" AND ".join(f"isfinite({name})" for name in _FEATURES)})"""

CARD_COLUMN_PROFILE = f"""WITH {_CELLS}
SELECT column_name, count(value) AS value_count, count(*) - count(value) AS missing_count, avg(value) AS mean,
    stddev_samp(value) AS sd, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells GROUP BY column_name"""

CARD_CLASS_MOMENTS = f"""WITH {_CELLS}
SELECT segment, column_name, count(member) AS value_count, avg(member) AS mean, stddev_samp(member) AS sd
FROM (SELECT *, IF(segment IN ('all', class::VARCHAR), value, NULL) AS member
      FROM (SELECT *, unnest(['all', '0', '1']) AS segment FROM cells WHERE column_name <> 'fraud_class'))
GROUP BY ALL"""

CARD_CLASS_SHARES = """
SELECT fraud_class, CASE fraud_class WHEN 0 THEN 'Class 0: No Fraud' WHEN 1 THEN 'Class 1: Fraud' END AS class_label,
    count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM card_transactions WHERE fraud_class IS NOT NULL GROUP BY fraud_class"""

FEATURE_CORRELATION_MATRIX = f"""WITH {_CELLS}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (txn_id) GROUP BY ALL"""

TOP_CORRELATED_FEATURES = f"""
WITH matrix AS ({FEATURE_CORRELATION_MATRIX}),
chosen AS (
    SELECT column_a AS name,
        (row_number() OVER (ORDER BY column_a <> 'fraud_class', correlation DESC NULLS LAST, column_a))::INT AS place
    FROM matrix WHERE column_b = 'fraud_class' QUALIFY place <= 11)
SELECT a.place AS position_a, b.place AS position_b, column_a, column_b, correlation
FROM matrix JOIN chosen a ON a.name = column_a JOIN chosen b ON b.name = column_b"""


def _scaled(name: str, fit_condition: str) -> str:
    mean, stddev = (
        f"{agg_func}(IF({fit_condition}, {name}, NULL)) OVER ()"
        for agg_func in ("favg", "stddev_pop")
    )
    return f"IF(isfinite({name}), ({name} - {mean}) / IF({stddev} < 1e-12, 1, {stddev}), NULL) AS {name}"


_MEASURES = (*(f"v{number}" for number in range(1, 29)), "amount")

STANDARDIZED_FEATURES = f"""
SELECT txn_id, {", ".join(_scaled(name, f"isfinite({name})") for name in _MEASURES)}, fraud_class
FROM card_transactions"""

STRATIFIED_SPLIT = f"WITH {_SPLIT} SELECT txn_id, fraud_class, split FROM usable"

_IS_TRAINING = "split = 'train'"

TRAIN_FITTED_SCALING = f"""WITH {_SPLIT}
SELECT txn_id, fraud_class, split, {", ".join(_scaled(name, _IS_TRAINING) for name in _FEATURES)} FROM usable"""

WITH_POSTERIORS = f"""WITH {_CELLS}, {_SPLIT},
scaling AS (
    SELECT column_name, avg(value) AS center, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM cells JOIN usable USING (txn_id) WHERE column_name IN {_FEATURES} GROUP BY 1),
scaled AS (SELECT txn_id, column_name, (value - center) / deviation AS z FROM cells JOIN scaling USING (column_name)),
training AS (FROM scaled JOIN usable USING (txn_id) WHERE split = 'train'),
normals AS (
    SELECT column_name, fraud_class, count(*) AS class_rows, avg(z) AS mean,
        var_pop(z) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(z) AS v FROM training GROUP BY column_name)) AS variance
    FROM training GROUP BY 1, 2),
likelihoods AS (
    SELECT txn_id, fraud_class, ln(max(class_rows)) - sum(ln(variance) + (z - mean) ^ 2 / variance) / 2 AS joint
    FROM scaled JOIN normals USING (column_name) GROUP BY 1, 2 HAVING count(z) = 5),
posteriors AS (
    SELECT txn_id, 1 / (1 + exp(least(sum(IF(fraud_class = 0, joint, -joint)), 700))) AS fraud_probability,
        (fraud_probability > 0.5)::INT AS predicted_class
    FROM likelihoods GROUP BY 1 HAVING count(*) = 2)
"""

NAIVE_BAYES_PREDICTIONS = f"""{WITH_POSTERIORS}
SELECT txn_id, fraud_class, fraud_probability, predicted_class FROM usable JOIN posteriors USING (txn_id)
WHERE split = 'test'"""

FRAUD_THRESHOLD_CURVE = f"""
SELECT threshold_pct::INT AS threshold_pct,
    count(*) FILTER (flagged AND fraud_class = 1) AS tp, count(*) FILTER (flagged AND fraud_class = 0) AS fp,
    count(*) FILTER (NOT flagged AND fraud_class = 0) AS tn, count(*) FILTER (NOT flagged AND fraud_class = 1) AS fn,
    tp / nullif(tp + fp, 0) AS precision_pos, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
    sum(IF(flagged AND fraud_class = 1 AND isfinite(amount), amount, 0)) AS caught_amount,
    sum(IF(NOT flagged AND fraud_class = 1 AND isfinite(amount), amount, 0)) AS missed_amount
FROM (
    SELECT *, fraud_probability > threshold_pct / 100 AS flagged FROM range(1, 100) t(threshold_pct)
    LEFT JOIN (FROM ({NAIVE_BAYES_PREDICTIONS}) JOIN card_transactions USING (txn_id, fraud_class)) ON TRUE)
GROUP BY 1"""
