"""SQL (DuckDB dialect) stating the result of every query whose result is fully determined.

Each statement reads the raw tables registered as views under their own names
(``contract_rows``, ``upload_lines``, ``weight_presets``) and restates a
query's definition directly, with whole-table windows and plain aggregates, so
that it can check the distributed Spark plan.  Queries that depend on the
isolation forest have no statement here.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+([.]0*)?"


def _number(col: str) -> str:
    t = f"trim({col})"
    d = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite({d}) THEN {d} END)"


def _whole(col: str) -> str:
    t = f"trim({col})"
    d = _number(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_INTEGER}') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) "
        f"WHEN {d} = round({d}) THEN TRY_CAST({d} AS BIGINT) END)"
    )


def _date(col: str) -> str:
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y') END)"
    )


TYPED_CTE = f"""typed AS (
  SELECT CAST(row_id AS BIGINT) AS row_id,
         coalesce(lot_id, 'nan') AS lot_id,
         {_whole('provider_bin')} AS provider_bin,
         coalesce(customer_bin, 'nan') AS customer_bin,
         coalesce({_number('contract_sum')}, 0.0) AS contract_sum,
         coalesce({_number('paid_sum')}, 0.0) AS paid_sum,
         CAST({_date('accept_date')} AS TIMESTAMP) AS accept_date,
         {_whole('order_method_id')} AS order_method_id
  FROM contract_rows)"""

VALID_CTE = """valid AS (
  SELECT * FROM typed WHERE accept_date IS NOT NULL AND provider_bin IS NOT NULL AND contract_sum > 0)"""

PROFILE_CTES = """provider_modes AS (
  SELECT provider_bin, order_method_id FROM (
    SELECT provider_bin, order_method_id,
           row_number() OVER (PARTITION BY provider_bin ORDER BY count(*) DESC, order_method_id) AS rn
    FROM valid WHERE order_method_id IS NOT NULL GROUP BY provider_bin, order_method_id) WHERE rn = 1),
pp AS (
  SELECT v.provider_bin, count(*) AS provider_contracts, sum(contract_sum) AS provider_total_value,
         avg(contract_sum) AS provider_avg_value, stddev_samp(contract_sum) AS provider_std_value,
         quantile_cont(contract_sum, 0.5) AS provider_median_value,
         count(DISTINCT customer_bin) AS provider_unique_customers,
         any_value(m.order_method_id) AS provider_common_method
  FROM valid v LEFT JOIN provider_modes m ON v.provider_bin = m.provider_bin GROUP BY v.provider_bin),
cp AS (
  SELECT customer_bin, count(*) AS customer_contracts, sum(contract_sum) AS customer_total_value,
         avg(contract_sum) AS customer_avg_value, quantile_cont(contract_sum, 0.5) AS customer_median_value,
         count(DISTINCT provider_bin) AS customer_unique_providers,
         count(DISTINCT order_method_id) AS customer_unique_methods
  FROM valid GROUP BY customer_bin),
pairs AS (
  SELECT customer_bin, provider_bin, count(*) AS cp_contracts, sum(contract_sum) AS cp_total_value,
         avg(contract_sum) AS cp_avg_value, min(accept_date) AS cp_first_date, max(accept_date) AS cp_last_date,
         (epoch_us(max(accept_date)) - epoch_us(min(accept_date))) // 86400000000 AS cp_duration_days
  FROM valid GROUP BY customer_bin, provider_bin),
mp AS (
  SELECT order_method_id, count(*) AS method_contracts, count(DISTINCT provider_bin) AS method_unique_providers,
         avg(contract_sum) AS method_avg_value, stddev_samp(contract_sum) AS method_std_value,
         count(DISTINCT provider_bin) / count(*) AS method_competition_ratio
  FROM valid WHERE order_method_id IS NOT NULL GROUP BY order_method_id),
ms AS (
  SELECT order_method_id, avg(contract_sum) AS mean, stddev_samp(contract_sum) AS std,
         quantile_cont(contract_sum, 0.5) AS median, quantile_cont(contract_sum, 0.25) AS q1,
         quantile_cont(contract_sum, 0.75) AS q3,
         quantile_cont(contract_sum, 0.75) - quantile_cont(contract_sum, 0.25) AS iqr
  FROM valid WHERE order_method_id IS NOT NULL GROUP BY order_method_id),
totals AS (
  SELECT sum(contract_sum) AS market_value,
         list_distinct(quantile_cont(contract_sum, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS edges,
         quantile_cont(contract_sum, 0.99) AS p99
  FROM valid)"""

ATTACHED_CTE = """attached AS (
  SELECT v.row_id, v.lot_id, v.provider_bin, v.customer_bin, v.contract_sum, v.paid_sum, v.accept_date,
         v.order_method_id,
         pp.provider_contracts, pp.provider_total_value, pp.provider_avg_value, pp.provider_std_value,
         pp.provider_median_value, pp.provider_unique_customers, pp.provider_common_method,
         cp.customer_contracts, cp.customer_total_value, cp.customer_avg_value, cp.customer_median_value,
         cp.customer_unique_providers, cp.customer_unique_methods,
         pairs.cp_contracts, pairs.cp_total_value, pairs.cp_avg_value, pairs.cp_first_date, pairs.cp_last_date,
         pairs.cp_duration_days,
         mp.method_contracts, mp.method_unique_providers, mp.method_avg_value, mp.method_std_value,
         mp.method_competition_ratio
  FROM valid v
  JOIN pp ON v.provider_bin = pp.provider_bin
  JOIN cp ON v.customer_bin = cp.customer_bin
  JOIN pairs ON v.customer_bin = pairs.customer_bin AND v.provider_bin = pairs.provider_bin
  LEFT JOIN mp ON v.order_method_id = mp.order_method_id)"""

FEATURES_CTE = """features AS (
  SELECT a.*,
         CAST(year(a.accept_date) AS INTEGER) AS year, CAST(month(a.accept_date) AS INTEGER) AS month,
         CAST(quarter(a.accept_date) AS INTEGER) AS quarter, CAST(isodow(a.accept_date) - 1 AS INTEGER) AS day_of_week,
         a.paid_sum / (a.contract_sum + 1e-6) AS payment_ratio, ln(1 + a.contract_sum) AS log_sum,
         CASE WHEN len(t.edges) > 1
              THEN CAST(greatest(len(list_filter(t.edges, lambda e: e < a.contract_sum)) - 1, 0) AS INTEGER) END
           AS price_category,
         a.cp_contracts / a.customer_contracts AS provider_concentration,
         a.cp_total_value / a.customer_total_value AS value_concentration,
         a.cp_contracts / a.provider_contracts AS provider_dependency,
         a.cp_contracts / a.provider_contracts AS customer_loyalty,
         a.provider_total_value / t.market_value AS provider_market_share,
         a.provider_contracts / a.method_contracts AS provider_win_rate,
         t.p99
  FROM attached a CROSS JOIN totals t)"""

SERIES_CTE = """series AS (
  SELECT row_id,
         lag(accept_date) OVER (PARTITION BY customer_bin, provider_bin ORDER BY accept_date, row_id) AS prev_date,
         count(*) OVER w AS window_contracts,
         stddev_pop(contract_sum) OVER w / (avg(contract_sum) OVER w + 1e-6) AS window_cv,
         sum(CASE WHEN contract_sum % 1000 = 0 THEN 1 ELSE 0 END) OVER w / count(*) OVER w AS round_share,
         count(*) OVER (PARTITION BY customer_bin, provider_bin ORDER BY accept_date
                        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND UNBOUNDED FOLLOWING) AS forward_contracts
  FROM valid
  WINDOW w AS (PARTITION BY customer_bin, provider_bin ORDER BY accept_date
               RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 30 DAYS FOLLOWING)),
gaps AS (
  SELECT s.*, v.accept_date,
         (epoch_us(v.accept_date) - epoch_us(s.prev_date)) // 86400000000 AS days_since_last
  FROM series s JOIN valid v USING (row_id))"""

RULES_CTE = """rules AS (
  SELECT f.row_id, f.lot_id, f.provider_bin, f.customer_bin, f.contract_sum, f.paid_sum, f.accept_date,
         f.order_method_id,
         CASE WHEN f.provider_concentration > 0.5 THEN f.provider_concentration ELSE 0.0e0 END AS count_concentration,
         CASE WHEN f.provider_unique_customers <= 2 AND f.provider_contracts > 10 THEN 0.85e0 ELSE 0.0e0 END
           AS customer_dependency,
         CASE WHEN f.value_concentration > 0.7 THEN f.value_concentration ELSE 0.0e0 END AS value_concentration_score,
         coalesce(f.cp_duration_days > 365 AND f.provider_concentration > 0.8, false) AS long_term_exclusive,
         CASE WHEN f.provider_market_share > 0.2 THEN 0.6e0 ELSE 0.0e0 END AS market_dominance,
         CASE WHEN g.window_contracts < 5 THEN 0.0e0
              WHEN g.window_cv < 0.2 THEN least(0.95e0, g.window_contracts / 8.0)
              WHEN g.window_cv < 0.4 THEN least(0.7e0, g.window_contracts / 12.0) ELSE 0.0e0 END AS similar_amounts,
         CASE WHEN g.window_contracts >= 5 AND g.round_share > 0.8 THEN 0.7e0 ELSE 0.0e0 END AS round_amounts,
         CASE WHEN g.days_since_last IS NOT NULL AND g.days_since_last < 7 AND g.forward_contracts > 5
              THEN 0.6e0 ELSE 0.0e0 END AS rapid_sequence,
         CASE WHEN f.method_competition_ratio < 0.2 THEN 0.7e0 ELSE 0.0e0 END AS low_competition_method,
         CASE WHEN f.order_method_id IN (6, 7) THEN 0.5e0 ELSE 0.0e0 END AS single_source,
         CASE WHEN f.customer_unique_providers <= 3 AND f.customer_contracts > 20 THEN 0.8e0 ELSE 0.0e0 END
           AS limited_providers,
         CASE WHEN f.provider_win_rate > 0.5 THEN 0.6e0 ELSE 0.0e0 END AS high_win_rate,
         CASE WHEN f.method_unique_providers < 5 AND f.method_contracts > 50 THEN 0.9e0 ELSE 0.0e0 END AS closed_market,
         CASE WHEN ms.std > 0 THEN least(abs(f.contract_sum - ms.median) / ms.std / 3, 1.0e0) ELSE 0.0e0 END AS z_score,
         coalesce(f.order_method_id IS NOT NULL AND f.contract_sum > ms.q3 + 1.5 * ms.iqr, false) AS above_fence,
         coalesce(f.contract_sum > f.p99, false) AS is_extreme
  FROM features f JOIN gaps g USING (row_id) LEFT JOIN ms ON f.order_method_id = ms.order_method_id),
components AS (
  SELECT r.*,
         CASE WHEN long_term_exclusive THEN 0.9e0
              ELSE greatest(count_concentration, customer_dependency, value_concentration_score, market_dominance)
         END AS supplier_concentration,
         greatest(similar_amounts, round_amounts, rapid_sequence) AS contract_splitting,
         greatest(low_competition_method, single_source, limited_providers, high_win_rate, closed_market)
           AS low_competition,
         CASE WHEN above_fence THEN greatest(z_score, 0.7e0) ELSE z_score END AS stat_score
  FROM rules r)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (TYPED_CTE, VALID_CTE)
_ALL = _BASE + (PROFILE_CTES, ATTACHED_CTE, FEATURES_CTE, SERIES_CTE, RULES_CTE)

COERCE_CONTRACT_TYPES_SQL = _with(*_BASE[:1]) + "SELECT * FROM typed"

VALID_CONTRACTS_SQL = _with(*_BASE) + "SELECT * FROM valid"

REJECTED_CONTRACT_ROWS_SQL = _with(*_BASE[:1]) + """SELECT row_id,
  CASE WHEN accept_date IS NULL THEN 'no_date' WHEN provider_bin IS NULL THEN 'no_provider' ELSE 'bad_amount' END
    AS reason
FROM typed WHERE NOT (accept_date IS NOT NULL AND provider_bin IS NOT NULL AND contract_sum > 0)"""

CALENDAR_FEATURES_SQL = _with(*_ALL[:6]) + "SELECT row_id, year, month, quarter, day_of_week FROM features"

PRICE_FEATURES_SQL = _with(*_ALL[:6]) + "SELECT row_id, payment_ratio, log_sum FROM features"

PRICE_DECILES_SQL = _with(*_ALL[:6]) + "SELECT row_id, price_category FROM features"

PROVIDER_PROFILE_SQL = _with(*_ALL[:3]) + "SELECT * FROM pp"

CUSTOMER_PROFILE_SQL = _with(*_ALL[:3]) + "SELECT * FROM cp"

PAIR_PROFILE_SQL = _with(*_ALL[:3]) + """SELECT customer_bin, provider_bin, cp_contracts, cp_total_value, cp_avg_value,
  cp_first_date, cp_last_date, cp_duration_days FROM pairs"""

METHOD_PROFILE_SQL = _with(*_ALL[:3]) + "SELECT * FROM mp"

PROVIDER_MARKET_SHARE_SQL = _with(*_ALL[:3]) + """SELECT pp.provider_bin, pp.provider_total_value / t.market_value
  AS provider_market_share FROM pp CROSS JOIN totals t"""

METHOD_PRICE_STATS_SQL = _with(*_ALL[:3]) + "SELECT * FROM ms"

ATTACH_PROFILES_SQL = _with(*_ALL[:4]) + "SELECT * FROM attached"

CONCENTRATION_RATIOS_SQL = _with(*_ALL[:6]) + """SELECT row_id, provider_concentration, value_concentration,
  provider_dependency, customer_loyalty FROM features"""

PROVIDER_WIN_RATE_SQL = _with(*_ALL[:6]) + "SELECT row_id, provider_win_rate FROM features"

CONTRACT_FEATURES_SQL = _with(*_ALL[:6]) + "SELECT * EXCLUDE (provider_win_rate, p99) FROM features"

DAYS_SINCE_LAST_SQL = _with(*_BASE, SERIES_CTE) + "SELECT row_id, prev_date, days_since_last FROM gaps"

PAIR_WINDOW_STATS_SQL = _with(*_BASE, SERIES_CTE) + """SELECT row_id, window_contracts, window_cv, round_share
FROM gaps"""

PAIR_FORWARD_COUNT_SQL = _with(*_BASE, SERIES_CTE) + "SELECT row_id, forward_contracts FROM gaps"


def _component(*columns: str) -> str:
    return _with(*_ALL) + f"SELECT row_id, {', '.join(columns)} FROM components"


RULE_COUNT_CONCENTRATION_SQL = _component("count_concentration")
RULE_CUSTOMER_DEPENDENCY_SQL = _component("customer_dependency")
RULE_VALUE_CONCENTRATION_SQL = _component("value_concentration_score")
RULE_LONG_TERM_EXCLUSIVE_SQL = _component(
    "long_term_exclusive", "CASE WHEN long_term_exclusive THEN 0.9e0 ELSE 0.0e0 END AS long_term_score"
)
RULE_MARKET_DOMINANCE_SQL = _component("market_dominance")
SUPPLIER_CONCENTRATION_SQL = _component("supplier_concentration")
RULE_SIMILAR_AMOUNTS_SQL = _component("similar_amounts")
RULE_ROUND_AMOUNTS_SQL = _component("round_amounts")
RULE_RAPID_SEQUENCE_SQL = _component("rapid_sequence")
CONTRACT_SPLITTING_SQL = _component("contract_splitting")
RULE_LOW_COMPETITION_METHOD_SQL = _component("low_competition_method")
RULE_SINGLE_SOURCE_SQL = _component("single_source")
RULE_LIMITED_PROVIDERS_SQL = _component("limited_providers")
RULE_HIGH_WIN_RATE_SQL = _component("high_win_rate")
RULE_CLOSED_MARKET_SQL = _component("closed_market")
LOW_COMPETITION_SQL = _component("low_competition")
PRICE_ZSCORE_SQL = _component("z_score")
PRICE_STAT_SCORE_SQL = _component("above_fence", "stat_score")
PRICE_EXTREME_SQL = _component("is_extreme")

RULE_HIT_COUNTS_SQL = _with(*_ALL) + """SELECT rule, CAST(hits AS BIGINT) AS hits FROM (
  SELECT count_if(count_concentration > 0) AS count_concentration,
         count_if(customer_dependency > 0) AS customer_dependency,
         count_if(value_concentration_score > 0) AS value_concentration_score,
         count_if(long_term_exclusive) AS long_term_exclusive,
         count_if(market_dominance > 0) AS market_dominance,
         count_if(similar_amounts > 0) AS similar_amounts,
         count_if(round_amounts > 0) AS round_amounts,
         count_if(rapid_sequence > 0) AS rapid_sequence,
         count_if(low_competition_method > 0) AS low_competition_method,
         count_if(single_source > 0) AS single_source,
         count_if(limited_providers > 0) AS limited_providers,
         count_if(high_win_rate > 0) AS high_win_rate,
         count_if(closed_market > 0) AS closed_market,
         count_if(above_fence) AS above_fence,
         count_if(is_extreme) AS is_extreme
  FROM components) UNPIVOT (hits FOR rule IN (count_concentration, customer_dependency, value_concentration_score,
  long_term_exclusive, market_dominance, similar_amounts, round_amounts, rapid_sequence, low_competition_method,
  single_source, limited_providers, high_win_rate, closed_market, above_fence, is_extreme))"""

CONCENTRATION_TOP10_SQL = _with(*_ALL) + """SELECT CAST(row_number() OVER (ORDER BY supplier_concentration DESC, row_id)
  AS INTEGER) AS rank, row_id, customer_bin, provider_bin, contract_sum, supplier_concentration
FROM components ORDER BY supplier_concentration DESC, row_id LIMIT 10"""

RULE_ONLY_RISK_SCORES_SQL = _with(*_ALL) + """, blended AS (
  SELECT *, CASE WHEN is_extreme THEN greatest(0.5e0 * stat_score, 0.8e0) ELSE 0.5e0 * stat_score END AS price_anomaly
  FROM components), scored AS (
  SELECT *, 0.25e0 * price_anomaly + 0.3e0 * supplier_concentration + 0.2e0 * contract_splitting
            + 0.25e0 * low_competition AS risk_blend FROM blended)
SELECT row_id, lot_id, provider_bin, customer_bin, contract_sum, paid_sum, accept_date, order_method_id,
       round_even(price_anomaly * 1000, 0) / 1000 AS price_anomaly,
       round_even(supplier_concentration * 1000, 0) / 1000 AS supplier_concentration,
       round_even(contract_splitting * 1000, 0) / 1000 AS contract_splitting,
       round_even(low_competition * 1000, 0) / 1000 AS low_competition,
       round_even(risk_blend * 1000, 0) / 1000 AS risk_score,
       CASE WHEN risk_blend > -0.01 AND risk_blend <= 0.3 THEN 'GREEN'
            WHEN risk_blend > 0.3 AND risk_blend <= 0.65 THEN 'YELLOW'
            WHEN risk_blend > 0.65 AND risk_blend <= 1.01 THEN 'RED' END AS risk_level
FROM scored"""

_CURRENT_ROWS, _EARLIER_ROWS = "FROM contract_rows", "FROM contract_rows WHERE loaded_at < TIMESTAMP '2024-01-01 00:00:00'"

RISK_LEVEL_CHANGES_SQL = f"""WITH previous AS ({RULE_ONLY_RISK_SCORES_SQL.replace(_CURRENT_ROWS, _EARLIER_ROWS)}),
newest AS ({RULE_ONLY_RISK_SCORES_SQL})
SELECT n.row_id, p.risk_level AS previous_level, n.risk_level, p.risk_score AS previous_score, n.risk_score
FROM newest n LEFT JOIN previous p USING (row_id)
WHERE p.row_id IS NULL OR p.risk_level IS DISTINCT FROM n.risk_level"""

METHOD_OUTLIER_SUMMARY_SQL = _with(*_ALL) + """SELECT order_method_id, count(*) AS contracts,
       count_if(above_fence) AS fence_contracts, coalesce(sum(contract_sum) FILTER (above_fence), 0.0) AS fence_value,
       count_if(is_extreme) AS extreme_contracts, coalesce(sum(contract_sum) FILTER (is_extreme), 0.0) AS extreme_value
FROM rules WHERE order_method_id IS NOT NULL GROUP BY order_method_id"""

REJECTED_ROW_SUMMARY_SQL = f"""SELECT CAST(loaded_at AS DATE) AS load_date, reason, count(*) AS rejected_rows
FROM ({REJECTED_CONTRACT_ROWS_SQL}) JOIN contract_rows USING (row_id) GROUP BY load_date, reason"""

PAIR_BURST_REPORT_SQL = _with(*_ALL) + """, bursts AS (
  SELECT row_id FROM rules WHERE similar_amounts > 0 OR round_amounts > 0), windows AS (
  SELECT row_id, customer_bin, provider_bin, min(accept_date) OVER w AS burst_start, max(accept_date) OVER w AS burst_end,
         count(*) OVER w AS contracts, sum(contract_sum) OVER w AS total_value
  FROM valid WINDOW w AS (PARTITION BY customer_bin, provider_bin ORDER BY accept_date
                          RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 30 DAYS FOLLOWING))
SELECT customer_bin, provider_bin, burst_start, burst_end, max(contracts) AS contracts, max(total_value) AS total_value,
       max(window_cv) AS amount_cv, max(round_share) AS round_share
FROM bursts JOIN windows USING (row_id) JOIN series USING (row_id)
GROUP BY customer_bin, provider_bin, burst_start, burst_end"""

PRICE_SCREENING_STREAM_SQL = _with(TYPED_CTE, VALID_CTE) + """, loads AS (
  SELECT v.*, r.loaded_at >= TIMESTAMP '2024-01-01 00:00:00' AS streamed FROM valid v JOIN contract_rows r USING (row_id)),
history AS (SELECT * FROM loads WHERE NOT streamed), stats AS (
  SELECT order_method_id, stddev_samp(contract_sum) AS std, quantile_cont(contract_sum, [0.25, 0.5, 0.75]) AS q
  FROM history WHERE order_method_id IS NOT NULL GROUP BY order_method_id),
screened AS (
  SELECT row_id, contract_sum, CASE WHEN std > 0 THEN least(abs(contract_sum - q[2]) / std / 3, 1.0e0) ELSE 0.0e0 END AS z_score,
         coalesce(contract_sum > q[3] + 1.5 * (q[3] - q[1]), false) AS above_fence
  FROM loads LEFT JOIN stats USING (order_method_id) WHERE streamed)
SELECT row_id, z_score, above_fence, CASE WHEN above_fence THEN greatest(z_score, 0.7e0) ELSE z_score END AS stat_score,
       coalesce(contract_sum > (SELECT quantile_cont(contract_sum, 0.99) FROM history), false) AS is_extreme
FROM screened"""

DATE_RANGE_SQL = _with(*_BASE) + "SELECT min(accept_date) AS first_date, max(accept_date) AS last_date FROM valid"


def expected_result_sql() -> dict[str, str]:
    """Query name to the SQL of its expected result, for every query whose result the SQL states exactly."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
