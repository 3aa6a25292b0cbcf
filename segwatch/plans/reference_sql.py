"""Reference SQL (DuckDB dialect) stating what the jobs return.

The raw tables are expected as views ``scoring_orders``, ``financial_risk``
and ``ae_weights``.  Tests compare the Spark jobs with these statements.
The statements spell the rules out row by row (a join to every kept pair, a
window per series), which is fine for checking small tables; the Spark jobs
compute the same results with grouping sets, bounded broadcasts and one
shuffle per stage.
"""

from __future__ import annotations

from itertools import combinations

from segwatch.settings import DIMENSIONS, SERIES_KEYS


def _canon(c: str) -> str:
    return f"upper(rtrim({c}))"


def _region(c: str) -> str:
    return f"upper(substr(lpad(trim({c}), 5, '0'), 1, 2))"


# SQL expression of each dimension, in declared order.
DIMENSION_SQL = {
    "concat_type_order": _canon("concat_type_order"),
    "code_banque": _canon("substr(iban, 5, 5)"),
    "end_sales_context_sales_ch": _canon("end_sales_context_sales_ch"),
    "departement": _region("titulaire_zip_code"),
    "domaine_email": _canon("list_filter(string_split(titulaire_email, '@'), lambda x: x <> '')[2]"),
    "logistics_delivery_mode": _canon("logistics_delivery_mode"),
    "delivery_point_id": _canon("delivery_point_id"),
    "code_point_vente": _canon("code_point_vente"),
    "device_brand_label": _canon("device_brand_label"),
    "departement_livraison": _region("zipcode"),
}

KEYS_SQL = ", ".join(SERIES_KEYS)
KEYS_ORDER_SQL = ", ".join(f"{k} ASC NULLS LAST" for k in SERIES_KEYS)
PERIOD_START_SQL = "DATE '2025-01-01'"
PERIOD_END_SQL = "DATE '2026-01-02'"
PERIOD_DAYS = 367


def _case(selector: str, source: str, names) -> str:
    """Value of the dimension named by ``selector`` in the row ``source``."""
    whens = " ".join(f"WHEN '{n}' THEN {source}.{n}" for n in names)
    return f"CASE {selector} {whens} END"


FACTS_CTE = (
    "facts AS (SELECT order_id, recorded_date, total_price_ttc, idnt_comp_fact, "
    "CAST(recorded_date AS DATE) AS day, "
    + ", ".join(f"{expr} AS {name}" for name, expr in DIMENSION_SQL.items())
    + " FROM scoring_orders)"
)

PAIR_CARDINALITY_CTE = "card AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS col_1, '{b}' AS col_2, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {a}, {b} FROM facts)) AS cardinality"
    for a, b in combinations(DIMENSIONS, 2)
) + ")"

PAIRS_CTE = (
    FACTS_CTE + ", " + PAIR_CARDINALITY_CTE + ", "
    "ranked AS (SELECT CAST(row_number() OVER (ORDER BY cardinality, col_1, col_2) AS INTEGER) AS pair_id, "
    "col_1, col_2, CAST(cardinality AS BIGINT) AS cardinality FROM card), "
    "kept AS (SELECT * FROM ranked WHERE cardinality < 1000), "
    "model AS (SELECT * FROM kept WHERE col_1 IN ("
    + ", ".join(f"'{k}'" for k in SERIES_KEYS)
    + ") AND col_2 IN ("
    + ", ".join(f"'{k}'" for k in SERIES_KEYS)
    + "))"
)

CELLS_CTE = (
    PAIRS_CTE + ", "
    "joined AS (SELECT f.*, r.mtt_rk_12 AS risk FROM facts f "
    "LEFT JOIN financial_risk r ON f.idnt_comp_fact = r.idnt_comp_fact), "
    "cells AS (SELECT j.order_id, k.pair_id, "
    + _case("k.col_1", "j", DIMENSIONS) + " AS val_1, "
    + _case("k.col_2", "j", DIMENSIONS) + " AS val_2, "
    "j.day, j.total_price_ttc AS price, j.risk, "
    "CASE WHEN j.risk IS NULL THEN NULL WHEN j.risk < 0 THEN j.risk ELSE 0.0 END AS neg, "
    "CASE WHEN j.risk >= 0 THEN j.risk ELSE 0.0 END AS pos "
    "FROM joined j CROSS JOIN kept k)"
)

_MEASURES_SQL = (
    "CAST(count(*) AS BIGINT) AS count_tot, "
    "CAST(sum(price) AS DECIMAL(38,2)) AS price_sum, "
    "CAST(min(price) AS DECIMAL(38,2)) AS price_min, "
    "CAST(max(price) AS DECIMAL(38,2)) AS price_max, "
    "CAST(avg(price) AS DOUBLE) AS price_avg, "
    "stddev_pop(price) AS price_std, "
    "stddev_pop(price) / nullif(CAST(avg(price) AS DOUBLE), 0) AS price_rsd, "
    "sum(risk) AS frisk_tot_sum, sum(neg) AS frisk_tot_neg, sum(pos) AS frisk_tot_pos, "
    "avg(risk) AS frisk_tot_avg, avg(neg) AS frisk_avg_neg, sum(pos) / count(*) AS frisk_avg_pos"
)

STATS_CTE = (
    CELLS_CTE + ", "
    "daily AS (SELECT pair_id, val_1, val_2, day, " + _MEASURES_SQL + " FROM cells GROUP BY pair_id, val_1, val_2, day), "
    "overall AS (SELECT pair_id, val_1, val_2, " + _MEASURES_SQL + " FROM cells GROUP BY pair_id, val_1, val_2), "
    "active AS (SELECT pair_id, val_1, val_2, CAST(count(DISTINCT day) AS BIGINT) AS active_days "
    "FROM cells GROUP BY pair_id, val_1, val_2)"
)

SERIES_CTE = (
    STATS_CTE + ", "
    f"catalog AS (SELECT DISTINCT {KEYS_SQL} FROM facts), "
    "attached AS (SELECT c.*, m.pair_id, CAST(coalesce(a.active_days, 0) AS BIGINT) AS st "
    "FROM catalog c CROSS JOIN model m LEFT JOIN active a ON a.pair_id = m.pair_id "
    "AND a.val_1 = " + _case("m.col_1", "c", SERIES_KEYS) + " AND a.val_2 = " + _case("m.col_2", "c", SERIES_KEYS) + "), "
    f"coverage AS (SELECT {KEYS_SQL}, CAST(count(*) FILTER (WHERE st > 0) AS INTEGER) AS n_pairs, "
    "CAST(sum(st) AS DOUBLE) AS somme_tot, "
    "CAST(sum(st) AS DOUBLE) / nullif(count(*) FILTER (WHERE st > 0), 0) AS avg_steps, "
    f"CAST(sum(st) AS DOUBLE) / nullif(count(*) FILTER (WHERE st > 0), 0) / {PERIOD_DAYS}.0 AS avg_steps_percent "
    f"FROM attached GROUP BY {KEYS_SQL}), "
    f"top AS (SELECT {KEYS_SQL}, CAST(row_number() OVER (ORDER BY avg_steps_percent DESC, {KEYS_ORDER_SQL}) AS INTEGER) AS rank, "
    "n_pairs, avg_steps_percent FROM coverage WHERE avg_steps_percent IS NOT NULL QUALIFY rank <= 200)"
)

PANEL_CTE = (
    SERIES_CTE + ", "
    f"calendar AS (SELECT CAST(range AS DATE) AS day FROM range({PERIOD_START_SQL}, {PERIOD_END_SQL} + INTERVAL 1 DAY, INTERVAL 1 DAY)), "
    f"grid AS (SELECT t.rank AS sid, t.{', t.'.join(SERIES_KEYS)}, t.n_pairs, d.day, "
    f"CAST(datediff('day', {PERIOD_START_SQL}, d.day) AS INTEGER) AS pos FROM top t CROSS JOIN calendar d), "
    "totals AS (SELECT day, CAST(count(*) AS BIGINT) AS day_count, "
    "CAST(sum(total_price_ttc) AS DECIMAL(38,2)) AS day_price_sum, "
    "CAST(avg(total_price_ttc) AS DOUBLE) AS day_price_avg, "
    "min(total_price_ttc) AS day_price_min, max(total_price_ttc) AS day_price_max FROM facts GROUP BY day), "
    "widened AS (SELECT g.*, m.pair_id, dd.pair_id IS NOT NULL AS matched, "
    "CASE WHEN dd.pair_id IS NULL THEN 0 ELSE dd.count_tot END AS count_tot, "
    "CASE WHEN dd.pair_id IS NULL THEN 0 ELSE dd.price_sum END AS price_sum, "
    "CASE WHEN dd.pair_id IS NULL THEN 0 ELSE dd.price_max END AS price_max, "
    "CASE WHEN dd.pair_id IS NULL THEN 0 ELSE dd.price_avg END AS price_avg "
    "FROM grid g CROSS JOIN model m LEFT JOIN daily dd ON dd.pair_id = m.pair_id AND dd.day = g.day "
    "AND dd.val_1 = " + _case("m.col_1", "g", SERIES_KEYS) + " AND dd.val_2 = " + _case("m.col_2", "g", SERIES_KEYS) + "), "
    "shares AS (SELECT w.*, "
    "CAST(w.count_tot AS DOUBLE) / nullif(CAST(t.day_count AS DOUBLE), 0) AS fs, "
    "CAST(w.price_sum AS DOUBLE) / nullif(CAST(t.day_price_sum AS DOUBLE), 0) AS fp, "
    "w.price_avg / nullif(t.day_price_avg, 0) AS fa, "
    "CAST(w.price_max AS DOUBLE) / nullif(CAST(t.day_price_max AS DOUBLE), 0) AS fm "
    "FROM widened w LEFT JOIN totals t ON t.day = w.day)"
)

_Z = (
    "CASE WHEN {x} IS NOT NULL AND count({x}) OVER w >= 2 AND min({x}) OVER w <> max({x}) OVER w "
    "THEN ({x} - avg({x}) OVER w) / stddev_samp({x}) OVER w END"
)

PREPROCESS_CTE = (
    PANEL_CTE + ", "
    "zscored AS (SELECT s.*, " + _Z.format(x="fs") + " AS fs_n, " + _Z.format(x="fp") + " AS fp_n "
    "FROM shares s WINDOW w AS (PARTITION BY sid, pair_id)), "
    "means AS (SELECT sid, day, n_pairs, "
    "coalesce(sum(fs), 0) / n_pairs AS mean_count, coalesce(sum(fp), 0) / n_pairs AS mean_price, "
    "coalesce(sum(fs_n), 0) / n_pairs AS mean_count_n, coalesce(sum(fp_n), 0) / n_pairs AS mean_price_n "
    "FROM zscored GROUP BY sid, day, n_pairs), "
    "smooth AS (SELECT m.*, "
    "avg(mean_count_n) OVER r AS mean_count_ma, avg(mean_price_n) OVER r AS mean_price_ma, "
    "mean_count_n - avg(mean_count_n) OVER (PARTITION BY day) AS mean_count_t, "
    "mean_price_n - avg(mean_price_n) OVER (PARTITION BY day) AS mean_price_t, "
    "row_number() OVER (PARTITION BY sid ORDER BY day) - 1 AS t, "
    "count(*) OVER (PARTITION BY sid) AS n, "
    "count(mean_count_n) OVER (PARTITION BY sid) AS nn_c, count(mean_price_n) OVER (PARTITION BY sid) AS nn_p, "
    "CASE WHEN count(mean_count_n) OVER c7 = 7 THEN avg(mean_count_n) OVER c7 END AS trend_c, "
    "CASE WHEN count(mean_price_n) OVER c7 = 7 THEN avg(mean_price_n) OVER c7 END AS trend_p "
    "FROM means m WINDOW r AS (PARTITION BY sid ORDER BY day ROWS BETWEEN 14 PRECEDING AND CURRENT ROW), "
    "c7 AS (PARTITION BY sid ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)), "
    "detr AS (SELECT *, mean_count_n - trend_c AS d_c, mean_price_n - trend_p AS d_p, t % 7 AS k FROM smooth), "
    "phase AS (SELECT sid, k, avg(d_c) AS m_c, avg(d_p) AS m_p FROM detr GROUP BY sid, k), "
    "phase_mean AS (SELECT sid, avg(m_c) AS mm_c, avg(m_p) AS mm_p FROM phase GROUP BY sid), "
    "resid AS (SELECT d.*, "
    "CASE WHEN d.n >= 14 AND d.n = d.nn_c THEN d.d_c - (p.m_c - q.mm_c) END AS mean_count_r, "
    "CASE WHEN d.n >= 14 AND d.n = d.nn_p THEN d.d_p - (p.m_p - q.mm_p) END AS mean_price_r "
    "FROM detr d JOIN phase p ON p.sid = d.sid AND p.k = d.k JOIN phase_mean q ON q.sid = d.sid), "
    f"pre AS (SELECT r.*, {', '.join('tp.' + k for k in SERIES_KEYS)}, "
    "r.mean_count_r IS NOT NULL AND r.mean_price_r IS NOT NULL AS complete "
    "FROM resid r JOIN top tp ON tp.rank = r.sid)"
)


def _with(cte: str, select: str) -> str:
    return f"WITH {cte} {select}"


DERIVE_DIMENSIONS_SQL = _with(FACTS_CTE, "SELECT order_id, " + ", ".join(DIMENSIONS) + " FROM facts")

PAIR_CARDINALITY_SQL = _with(PAIRS_CTE, "SELECT col_1, col_2, cardinality FROM ranked")
RANK_PAIRS_SQL = _with(PAIRS_CTE, "SELECT pair_id, col_1, col_2, cardinality FROM ranked")
FILTER_PAIRS_SQL = _with(PAIRS_CTE, "SELECT pair_id, col_1, col_2, cardinality FROM kept")
DISCOVER_PAIRS_SQL = _with(
    PAIRS_CTE, "SELECT pair_id, col_1, col_2, cardinality, cardinality < 1000 AS kept FROM ranked"
)
RETAINED_DIMENSIONS_SQL = _with(
    PAIRS_CTE
    + ", dims AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{d}', {i + 1})" for i, d in enumerate(DIMENSIONS))
    + ") v(dimension, position)), uses AS (SELECT col_1 AS dimension FROM kept UNION ALL SELECT col_2 FROM kept)",
    "SELECT d.dimension, CAST(d.position AS INTEGER) AS position, count(u.dimension) > 0 AS kept, "
    "CAST(count(u.dimension) AS BIGINT) AS n_kept_pairs FROM dims d LEFT JOIN uses u ON u.dimension = d.dimension "
    "GROUP BY d.dimension, d.position",
)

PAIR_CELLS_SQL = _with(CELLS_CTE, "SELECT order_id, pair_id, val_1, val_2, day, price, risk FROM cells")
_STAT_COLS = (
    "count_tot, price_sum, price_min, price_max, price_avg, price_std, price_rsd, frisk_tot_sum, "
    "frisk_tot_neg, frisk_tot_pos, frisk_tot_avg, frisk_avg_neg, frisk_avg_pos"
)
PAIR_STATS_SQL = _with(STATS_CTE, f"SELECT pair_id, val_1, val_2, {_STAT_COLS} FROM overall")
PAIR_DAILY_STATS_SQL = _with(STATS_CTE, f"SELECT pair_id, val_1, val_2, day, {_STAT_COLS} FROM daily")
PAIR_ACTIVE_DAYS_SQL = _with(STATS_CTE, "SELECT * FROM active")

SERIES_CATALOG_SQL = _with(FACTS_CTE, f"SELECT DISTINCT {KEYS_SQL} FROM facts")
SERIES_DAYS_SQL = _with(
    FACTS_CTE, f"SELECT day, {KEYS_SQL}, CAST(count(*) AS BIGINT) AS n_rows FROM facts GROUP BY day, {KEYS_SQL}"
)
ATTACH_ACTIVE_DAYS_SQL = _with(SERIES_CTE, f"SELECT {KEYS_SQL}, pair_id, st FROM attached")
SERIES_COVERAGE_SQL = _with(SERIES_CTE, "SELECT * FROM coverage")
TOP_SERIES_SQL = _with(SERIES_CTE, "SELECT * FROM top")
COVERAGE_HISTOGRAM_SQL = _with(
    SERIES_CTE
    + ", x AS (SELECT avg_steps_percent AS v FROM coverage WHERE avg_steps_percent IS NOT NULL), "
    "ext AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
    "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x), "
    "bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101)), "
    "g AS (SELECT v, lo, (hi - lo) / 100 AS w, CAST(floor((v - lo) / ((hi - lo) / 100)) AS INTEGER) + 1 AS b FROM x, ext), "
    "hits AS (SELECT least(greatest(CASE WHEN v < lo + (b - 1) * w THEN b - 1 WHEN v >= lo + b * w THEN b + 1 "
    "ELSE b END, 1), 100) AS bin FROM g)",
    "SELECT b.bin, e.lo + (b.bin - 1) * (e.hi - e.lo) / 100 AS lo, e.lo + b.bin * (e.hi - e.lo) / 100 AS hi, "
    "CAST(count(h.bin) AS BIGINT) AS n FROM bins b CROSS JOIN ext e LEFT JOIN hits h ON h.bin = b.bin "
    "GROUP BY b.bin, e.lo, e.hi",
)
SELECT_SERIES_SQL = _with(
    SERIES_CTE + ", sd AS (SELECT day, " + KEYS_SQL + ", CAST(count(*) AS BIGINT) AS n_rows FROM facts GROUP BY ALL)",
    "SELECT sd.day, " + ", ".join(f"sd.{k}" for k in SERIES_KEYS) + ", sd.n_rows, t.n_pairs FROM sd JOIN top t ON "
    + " AND ".join(f"sd.{k} IS NOT DISTINCT FROM t.{k}" for k in SERIES_KEYS),
)
DENSIFY_CALENDAR_SQL = _with(
    PANEL_CTE + ", seen AS (SELECT DISTINCT day, " + KEYS_SQL + " FROM facts)",
    "SELECT " + ", ".join(f"g.{k}" for k in SERIES_KEYS) + ", g.day, g.pos, EXISTS (SELECT 1 FROM seen s WHERE s.day = g.day AND "
    + " AND ".join(f"s.{k} IS NOT DISTINCT FROM g.{k}" for k in SERIES_KEYS) + ") AS observed FROM grid g",
)
DAILY_TOTALS_SQL = _with(PANEL_CTE, "SELECT * FROM totals")
JOIN_DAILY_TOTALS_SQL = _with(
    PANEL_CTE,
    f"SELECT {', '.join('g.' + k for k in SERIES_KEYS)}, g.day, t.day_count, t.day_price_sum, t.day_price_avg, "
    "t.day_price_min, t.day_price_max FROM grid g LEFT JOIN totals t ON t.day = g.day",
)
WIDEN_DAILY_SQL = _with(
    PANEL_CTE, f"SELECT {KEYS_SQL}, day, pair_id, matched, count_tot, price_sum, price_max, price_avg FROM widened"
)
WIDEN_OVERALL_SQL = _with(
    SERIES_CTE,
    f"SELECT {', '.join('c.' + k for k in SERIES_KEYS)}, m.pair_id, o.pair_id IS NOT NULL AS matched, "
    "CASE WHEN o.pair_id IS NULL THEN 0 ELSE o.count_tot END AS count_tot, "
    "CASE WHEN o.pair_id IS NULL THEN 0 ELSE o.price_sum END AS price_sum, "
    "CASE WHEN o.pair_id IS NULL THEN 0 ELSE o.price_std END AS price_std, "
    "CASE WHEN o.pair_id IS NULL THEN 0 ELSE o.frisk_tot_sum END AS frisk_tot_sum, "
    "CASE WHEN o.pair_id IS NULL THEN 0 ELSE o.frisk_avg_pos END AS frisk_avg_pos "
    "FROM catalog c CROSS JOIN model m LEFT JOIN overall o ON o.pair_id = m.pair_id "
    "AND o.val_1 = " + _case("m.col_1", "c", SERIES_KEYS) + " AND o.val_2 = " + _case("m.col_2", "c", SERIES_KEYS),
)
DAILY_SHARE_SQL = _with(PANEL_CTE, f"SELECT {KEYS_SQL}, day, pair_id, fs, fp, fa, fm FROM shares")
BUILD_PANEL_SQL = _with(PANEL_CTE, f"SELECT {KEYS_SQL}, day, pair_id, fs, fp FROM shares")
LOAD_SERIES_SQL = _with(PANEL_CTE, f"SELECT {KEYS_SQL}, day, pair_id, fs, fp, n_pairs FROM shares")
PANEL_SHAPE_SQL = _with(
    PANEL_CTE,
    "SELECT CAST(count(DISTINCT day) AS BIGINT) AS n_days, CAST(count(DISTINCT sid) AS BIGINT) AS n_series, "
    "CAST(count(DISTINCT pair_id) AS BIGINT) AS n_model_pairs, CAST(count(*) AS BIGINT) AS n_rows FROM shares",
)
SERIES_ZSCORE_SQL = _with(PREPROCESS_CTE, f"SELECT {KEYS_SQL}, day, pair_id, fs_n, fp_n FROM zscored")
CHANNEL_MEANS_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, day, n_pairs, mean_count, mean_price, mean_count_n, mean_price_n FROM pre",
)
ROLLING_MEAN_SQL = _with(PREPROCESS_CTE, f"SELECT {KEYS_SQL}, day, mean_count_ma, mean_price_ma FROM pre")
GLOBAL_DETREND_SQL = _with(PREPROCESS_CTE, f"SELECT {KEYS_SQL}, day, mean_count_t, mean_price_t FROM pre")
POSITIVE_SHIFT_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, day, mean_count_n + abs(min(mean_count_n) OVER ()) + 1 AS mean_count_s, "
    "mean_price_n + abs(min(mean_price_n) OVER ()) + 1 AS mean_price_s FROM pre",
)
SEASONAL_RESIDUAL_SQL = _with(PREPROCESS_CTE, f"SELECT {KEYS_SQL}, day, mean_count_r, mean_price_r FROM pre")
PREPROCESS_SERIES_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, day, mean_count, mean_price, mean_count_n, mean_price_n, mean_count_ma, mean_price_ma, "
    "mean_count_t, mean_price_t, mean_count_r, mean_price_r, complete FROM pre",
)
SERIES_POSITION_SQL = _with(
    PREPROCESS_CTE, f"SELECT {KEYS_SQL}, day, CAST(t AS INTEGER) AS pos, CAST(n AS INTEGER) AS n_days FROM pre"
)
ORDER_SERIES_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, day, CAST(row_number() OVER (ORDER BY {KEYS_ORDER_SQL}, day) AS BIGINT) AS seq FROM pre",
)
TOP_RESIDUAL_SEGMENT_DAYS_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, day, (mean_count_r * mean_count_r + mean_price_r * mean_price_r) / 2 AS score "
    f"FROM pre WHERE complete ORDER BY score DESC, {KEYS_ORDER_SQL}, day LIMIT 20",
)
_STEP = "[coalesce(lead(mean_count_r, {i}) OVER s, 0), coalesce(lead(mean_price_r, {i}) OVER s, 0)]"
SEQUENCE_WINDOWS_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, start_pos, start_day, x FROM (SELECT {KEYS_SQL}, CAST(t AS INTEGER) AS start_pos, "
    "day AS start_day, n, [" + ", ".join(_STEP.format(i=i) for i in range(5)) + "] AS x "
    "FROM pre WINDOW s AS (PARTITION BY sid ORDER BY day)) WHERE start_pos % 5 = 0 AND start_pos + 5 < n",
)
NEXT_STEP_TARGETS_SQL = _with(
    PREPROCESS_CTE,
    f"SELECT {KEYS_SQL}, start_pos, target_day, y FROM (SELECT {KEYS_SQL}, CAST(t AS INTEGER) AS start_pos, n, "
    "lead(day, 5) OVER s AS target_day, " + _STEP.format(i=5) + " AS y "
    "FROM pre WINDOW s AS (PARTITION BY sid ORDER BY day)) WHERE start_pos % 5 = 0 AND start_pos + 5 < n",
)

SCAN_FACTS_SQL = "SELECT * FROM scoring_orders"
BANK_CODE_SQL = (
    "SELECT iban, " + DIMENSION_SQL["code_banque"] + " AS code_banque, CAST(count(*) AS BIGINT) AS n_rows "
    "FROM scoring_orders GROUP BY iban"
)
POSTAL_REGION_SQL = (
    "SELECT postcode, " + _region("postcode") + " AS departement, CAST(count(*) AS BIGINT) AS n_rows FROM "
    "(SELECT titulaire_zip_code AS postcode FROM scoring_orders UNION ALL SELECT zipcode FROM scoring_orders) "
    "GROUP BY postcode"
)
EMAIL_DOMAIN_SQL = (
    "SELECT titulaire_email, " + DIMENSION_SQL["domaine_email"] + " AS domaine_email, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM scoring_orders GROUP BY titulaire_email"
)
TO_DAY_SQL = (
    "SELECT CAST(recorded_date AS DATE) AS day, strftime(CAST(recorded_date AS DATE), '%d/%m/%Y') AS day_text, "
    "CAST(CAST(recorded_date AS DATE) AS TIMESTAMP) AS day_start, CAST(count(*) AS BIGINT) AS n_rows "
    "FROM scoring_orders GROUP BY 1"
)
CANONICAL_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw, {_canon(c)} AS canonical, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM scoring_orders GROUP BY {c}"
    for c in ("concat_type_order", "end_sales_context_sales_ch", "logistics_delivery_mode", "device_brand_label")
)
SIGNED_SPLIT_SQL = (
    "SELECT idnt_comp_fact, mtt_rk_12, "
    "CASE WHEN mtt_rk_12 IS NULL THEN NULL WHEN mtt_rk_12 < 0 THEN mtt_rk_12 ELSE 0.0 END AS risk_neg, "
    "CASE WHEN mtt_rk_12 >= 0 THEN mtt_rk_12 ELSE 0.0 END AS risk_pos FROM financial_risk"
)
JOIN_RISK_SQL = (
    "SELECT o.order_id, o.idnt_comp_fact, o.total_price_ttc, r.mtt_rk_12 AS risk FROM scoring_orders o "
    "LEFT JOIN financial_risk r ON o.idnt_comp_fact = r.idnt_comp_fact"
)
DATE_RANGE_FILTER_SQL = (
    "SELECT order_id, recorded_date, total_price_ttc, idnt_comp_fact FROM scoring_orders "
    "WHERE CAST(recorded_date AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'"
)
UNIQUE_KEY_VIOLATIONS_SQL = (
    "SELECT order_id, CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM scoring_orders s WHERE s.order_id = o.order_id)) AS BIGINT) "
    "AS n_versions FROM scoring_orders o GROUP BY order_id HAVING count(*) > 1"
)
RISK_KEY_DUPLICATES_SQL = (
    "SELECT r.idnt_comp_fact, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT r.mtt_rk_12) AS BIGINT) AS n_amounts, "
    "CAST((SELECT count(*) FROM scoring_orders o WHERE o.idnt_comp_fact = r.idnt_comp_fact) AS BIGINT) AS n_orders "
    "FROM financial_risk r GROUP BY r.idnt_comp_fact HAVING count(*) > 1"
)


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "scan_facts": SCAN_FACTS_SQL,
        "derive_dimensions": DERIVE_DIMENSIONS_SQL,
        "bank_code": BANK_CODE_SQL,
        "postal_region": POSTAL_REGION_SQL,
        "email_domain": EMAIL_DOMAIN_SQL,
        "to_day": TO_DAY_SQL,
        "canonical_keys": CANONICAL_KEYS_SQL,
        "signed_split": SIGNED_SPLIT_SQL,
        "join_risk": JOIN_RISK_SQL,
        "date_range_filter": DATE_RANGE_FILTER_SQL,
        "pair_cardinality": PAIR_CARDINALITY_SQL,
        "rank_pairs": RANK_PAIRS_SQL,
        "filter_pairs": FILTER_PAIRS_SQL,
        "discover_pairs": DISCOVER_PAIRS_SQL,
        "retained_dimensions": RETAINED_DIMENSIONS_SQL,
        "pair_cells": PAIR_CELLS_SQL,
        "pair_stats": PAIR_STATS_SQL,
        "pair_daily_stats": PAIR_DAILY_STATS_SQL,
        "build_pair_statistics": PAIR_DAILY_STATS_SQL,
        "stream_daily_pair_stats": PAIR_DAILY_STATS_SQL,
        "pair_active_days": PAIR_ACTIVE_DAYS_SQL,
        "series_catalog": SERIES_CATALOG_SQL,
        "series_days": SERIES_DAYS_SQL,
        "stream_series_days": _with(FACTS_CTE, f"SELECT DISTINCT day, {KEYS_SQL} FROM facts"),
        "attach_active_days": ATTACH_ACTIVE_DAYS_SQL,
        "series_coverage": SERIES_COVERAGE_SQL,
        "coverage_histogram": COVERAGE_HISTOGRAM_SQL,
        "top_series": TOP_SERIES_SQL,
        "select_series": SELECT_SERIES_SQL,
        "densify_calendar": DENSIFY_CALENDAR_SQL,
        "daily_totals": DAILY_TOTALS_SQL,
        "stream_daily_totals": DAILY_TOTALS_SQL,
        "join_daily_totals": JOIN_DAILY_TOTALS_SQL,
        "widen_daily": WIDEN_DAILY_SQL,
        "widen_overall": WIDEN_OVERALL_SQL,
        "daily_share": DAILY_SHARE_SQL,
        "build_panel": BUILD_PANEL_SQL,
        "load_series": LOAD_SERIES_SQL,
        "panel_shape": PANEL_SHAPE_SQL,
        "series_zscore": SERIES_ZSCORE_SQL,
        "channel_means": CHANNEL_MEANS_SQL,
        "rolling_mean": ROLLING_MEAN_SQL,
        "global_detrend": GLOBAL_DETREND_SQL,
        "positive_shift": POSITIVE_SHIFT_SQL,
        "seasonal_residual": SEASONAL_RESIDUAL_SQL,
        "preprocess_series": PREPROCESS_SERIES_SQL,
        "series_position": SERIES_POSITION_SQL,
        "order_series": ORDER_SERIES_SQL,
        "top_residual_segment_days": TOP_RESIDUAL_SEGMENT_DAYS_SQL,
        "sequence_windows": SEQUENCE_WINDOWS_SQL,
        "next_step_targets": NEXT_STEP_TARGETS_SQL,
        "unique_key_violations": UNIQUE_KEY_VIOLATIONS_SQL,
        "risk_key_duplicates": RISK_KEY_DUPLICATES_SQL,
    }
