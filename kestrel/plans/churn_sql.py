"""Plain-SQL statements (DuckDB dialect) of what several churn jobs compute, over views named like
the input tables.  They restate the rules independently of the DataFrame code and serve as its
test oracle."""

# The churn table: contracts left-joined to de-duplicated satellites, labelled.
CHURN_TABLE_CTE = r"""
internet_u AS (SELECT DISTINCT * FROM internet),
personal_u AS (SELECT DISTINCT * FROM personal),
phone_u AS (SELECT DISTINCT * FROM phone),
churn AS (
  SELECT c.customer_id,
         CAST(c.begin_date AS TIMESTAMP) AS begin_date,
         CASE WHEN c.end_date <> 'No' AND regexp_full_match(c.end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(c.end_date AS TIMESTAMP) END AS end_date,
         c.type, c.paperless_billing, c.payment_method, c.monthly_charges, c.total_charges,
         i.internet_service, i.online_security, i.online_backup, i.device_protection, i.tech_support,
         i.streaming_tv, i.streaming_movies, p.gender, p.senior_citizen, p.partner, p.dependents,
         ph.multiple_lines,
         CASE WHEN c.end_date IS NOT DISTINCT FROM 'No' THEN 0 ELSE 1 END AS target
  FROM contracts c
  LEFT JOIN internet_u i ON i.customer_id = c.customer_id
  LEFT JOIN personal_u p ON p.customer_id = c.customer_id
  LEFT JOIN phone_u ph ON ph.customer_id = c.customer_id)
"""

CHURN_FEATURES = ("begin_date, end_date, type, paperless_billing, payment_method, monthly_charges, total_charges, "
                  "internet_service, online_security, online_backup, device_protection, tech_support, streaming_tv, "
                  "streaming_movies, gender, senior_citizen, partner, dependents, multiple_lines, target")

CHURN_STAR_JOIN_SQL = """
SELECT c.*, i.* EXCLUDE (customer_id), p.* EXCLUDE (customer_id), ph.* EXCLUDE (customer_id)
FROM contracts c
LEFT JOIN internet i ON i.customer_id = c.customer_id
LEFT JOIN personal p ON p.customer_id = c.customer_id
LEFT JOIN phone ph ON ph.customer_id = c.customer_id
"""

CHURN_LABEL_SQL = f"WITH {CHURN_TABLE_CTE} SELECT customer_id, end_date, target FROM churn"

CHURN_DROP_DUPLICATES_SQL = f"""
WITH {CHURN_TABLE_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY {CHURN_FEATURES}) AS group_size FROM churn)
SELECT * EXCLUDE (group_size) FROM sized WHERE group_size = 1
"""

CHURN_DUPLICATE_ROWS_SQL = f"""
WITH {CHURN_TABLE_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY {CHURN_FEATURES}) AS group_size FROM churn)
SELECT * FROM sized WHERE group_size > 1
"""

CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH {CHURN_TABLE_CTE}
SELECT type, internet_service, count(*) AS customers, CAST(sum(target) AS BIGINT) AS churned,
       sum(target) / count(*) AS churn_rate
FROM churn GROUP BY type, internet_service
"""

CHURN_BY_TENURE_COHORT_SQL = f"""
WITH {CHURN_TABLE_CTE}
SELECT strftime(begin_date, '%Y-%m') AS cohort, count(*) AS customers, CAST(sum(target) AS BIGINT) AS churned,
       sum(target) / count(*) AS churn_rate, avg(monthly_charges) AS avg_monthly_charges
FROM churn GROUP BY 1
"""

REVENUE_AT_RISK_BY_PAYMENT_SQL = f"""
WITH {CHURN_TABLE_CTE},
g AS (SELECT payment_method, count(*) AS customers, CAST(sum(target) AS BIGINT) AS churned,
             coalesce(sum(monthly_charges) FILTER (WHERE target = 0), 0) AS kept_revenue,
             coalesce(sum(monthly_charges) FILTER (WHERE target = 1), 0) AS lost_revenue
      FROM churn GROUP BY payment_method)
SELECT *, CASE WHEN kept_revenue + lost_revenue <> 0 THEN lost_revenue / (kept_revenue + lost_revenue) END AS lost_share
FROM g
"""

CHURN_BY_SERVICE_COUNT_SQL = f"""
WITH {CHURN_TABLE_CTE},
n AS (SELECT target,
        CAST((online_security IS NOT DISTINCT FROM 'Yes') AS INT) + CAST((online_backup IS NOT DISTINCT FROM 'Yes') AS INT)
      + CAST((device_protection IS NOT DISTINCT FROM 'Yes') AS INT) + CAST((tech_support IS NOT DISTINCT FROM 'Yes') AS INT)
      + CAST((streaming_tv IS NOT DISTINCT FROM 'Yes') AS INT) + CAST((streaming_movies IS NOT DISTINCT FROM 'Yes') AS INT)
        AS n_services FROM churn)
SELECT n_services, count(*) AS customers, CAST(sum(target) AS BIGINT) AS churned, sum(target) / count(*) AS churn_rate
FROM n GROUP BY n_services
"""

SATELLITE_REPEATED_KEYS_SQL = """
WITH k AS (
  SELECT 'contracts' AS table_name, customer_id, count(*) AS n FROM contracts GROUP BY customer_id
  UNION ALL SELECT 'internet', customer_id, count(*) FROM internet GROUP BY customer_id
  UNION ALL SELECT 'personal', customer_id, count(*) FROM personal GROUP BY customer_id
  UNION ALL SELECT 'phone', customer_id, count(*) FROM phone GROUP BY customer_id)
SELECT table_name, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (WHERE customer_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND n > 1) AS repeated_keys
FROM k GROUP BY table_name
"""

STRATIFIED_SPLIT_SQL = f"""
WITH {CHURN_TABLE_CTE},
r AS (SELECT customer_id, target,
             row_number() OVER (PARTITION BY target ORDER BY md5('42:' || customer_id), customer_id) AS rn,
             count(*) OVER (PARTITION BY target) AS n
      FROM churn)
SELECT customer_id, target, CASE WHEN rn > n - ceil(n * 0.25) THEN 'valid' ELSE 'train' END AS split FROM r
"""

STRATIFIED_FOLDS_SQL = f"""
WITH {CHURN_TABLE_CTE},
r AS (SELECT customer_id, target,
             row_number() OVER (PARTITION BY target ORDER BY md5('42:' || customer_id), customer_id) AS rn,
             count(*) OVER (PARTITION BY target) AS n
      FROM churn),
b AS (SELECT *, n // 5 AS q, n % 5 AS r FROM r)
SELECT customer_id, target,
       CAST(CASE WHEN rn <= r * (q + 1) THEN (rn - 1) // (q + 1) + 1
                 ELSE r + (rn - r * (q + 1) - 1) // greatest(q, 1) + 1 END AS INT) AS fold
FROM b
"""

ORDERED_TARGET_ENCODING_SQL = f"""
WITH {CHURN_TABLE_CTE},
o AS (SELECT *, md5('42:' || customer_id) AS h, avg(target) OVER () AS prior FROM churn)
SELECT customer_id,
  (coalesce(sum(target) OVER (PARTITION BY type ORDER BY h, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
  / (count(*) OVER (PARTITION BY type ORDER BY h, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS type_te,
  (coalesce(sum(target) OVER (PARTITION BY payment_method ORDER BY h, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + prior)
  / (count(*) OVER (PARTITION BY payment_method ORDER BY h, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1) AS payment_method_te
FROM o
"""

TARGET_ENCODING_APPLY_SQL = f"""
WITH {CHURN_TABLE_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY md5('42:' || customer_id), customer_id) AS rn,
             count(*) OVER (PARTITION BY target) AS n FROM churn),
s AS (SELECT *, CASE WHEN rn > n - ceil(n * 0.25) THEN 'valid' ELSE 'train' END AS split FROM r),
tr AS (SELECT * FROM s WHERE split = 'train'),
prior AS (SELECT avg(target) AS p FROM tr),
t AS (SELECT type, sum(target) AS s, count(*) AS n FROM tr GROUP BY type),
m AS (SELECT payment_method, sum(target) AS s, count(*) AS n FROM tr GROUP BY payment_method)
SELECT v.customer_id,
  CASE WHEN t.n >= 2 THEN (t.s + (SELECT p FROM prior)) / (t.n + 1) ELSE (SELECT p FROM prior) END AS type_te,
  CASE WHEN m.n >= 2 THEN (m.s + (SELECT p FROM prior)) / (m.n + 1) ELSE (SELECT p FROM prior) END AS payment_method_te
FROM s v
LEFT JOIN t ON t.type IS NOT DISTINCT FROM v.type
LEFT JOIN m ON m.payment_method IS NOT DISTINCT FROM v.payment_method
WHERE v.split = 'valid'
"""

STANDARDIZE_CHARGES_SQL = f"""
WITH {CHURN_TABLE_CTE},
st AS (SELECT avg(monthly_charges) AS mm, coalesce(nullif(stddev_pop(monthly_charges), 0), 1) AS ms,
              avg(total_charges) AS tm, coalesce(nullif(stddev_pop(total_charges), 0), 1) AS ts FROM churn)
SELECT customer_id, (monthly_charges - (SELECT mm FROM st)) / (SELECT ms FROM st) AS monthly_charges_z,
       (total_charges - (SELECT tm FROM st)) / (SELECT ts FROM st) AS total_charges_z
FROM churn
"""

CLASS_WEIGHTS_SQL = f"""
WITH {CHURN_TABLE_CTE},
g AS (SELECT target, count(*) AS n FROM churn GROUP BY target)
SELECT target, n, max(n) OVER () / n AS weight FROM g
"""

F1_OF_RULE_SQL = f"""
WITH {CHURN_TABLE_CTE},
p AS (SELECT target, CASE WHEN type = 'Month-to-month' THEN 1 ELSE 0 END AS pred FROM churn),
c AS (SELECT count(*) FILTER (WHERE target = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE target = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE target = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE target = 0 AND pred = 0) AS tn FROM p)
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

ROC_AUC_OF_SCORE_SQL = f"""
WITH {CHURN_TABLE_CTE},
g AS (SELECT monthly_charges AS s, count(*) FILTER (WHERE target = 1) AS p, count(*) FILTER (WHERE target = 0) AS n
      FROM churn WHERE monthly_charges IS NOT NULL GROUP BY 1),
c AS (SELECT *, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(n) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc
FROM c
"""

# Text columns of the churn table (filled with their most frequent value), and the doubles (mean).
CHURN_TEXT_COLUMNS = ["type", "paperless_billing", "payment_method", "internet_service", "online_security",
                      "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
                      "gender", "partner", "dependents", "multiple_lines"]


def _mode_sql(c: str) -> str:
    return f"(SELECT {c} FROM dedup WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


# De-duplicated churn rows with gaps filled: the mean for doubles, the rounded mean for the integer
# flag, the most frequent value (ties to the smallest) for text.
IMPUTED_CTE = f"""
{CHURN_TABLE_CTE},
dedup AS (SELECT * EXCLUDE (group_size)
          FROM (SELECT *, count(*) OVER (PARTITION BY {CHURN_FEATURES}) AS group_size FROM churn)
          WHERE group_size = 1),
means AS (SELECT avg(monthly_charges) AS m_mc, avg(total_charges) AS m_tc, avg(senior_citizen) AS m_sc FROM dedup),
imputed AS (
  SELECT customer_id, begin_date, end_date,
         {", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CHURN_TEXT_COLUMNS[:3])},
         coalesce(monthly_charges, (SELECT m_mc FROM means)) AS monthly_charges,
         coalesce(total_charges, (SELECT m_tc FROM means)) AS total_charges,
         {", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CHURN_TEXT_COLUMNS[3:11])},
         coalesce(senior_citizen, CAST(round((SELECT m_sc FROM means)) AS INT)) AS senior_citizen,
         {", ".join(f"coalesce({c}, {_mode_sql(c)}) AS {c}" for c in CHURN_TEXT_COLUMNS[11:])},
         target
  FROM dedup),
fences AS (
  SELECT 'monthly_charges' AS column_name, quantile_cont(monthly_charges, 0.25) AS q1, quantile_cont(monthly_charges, 0.75) AS q3 FROM imputed
  UNION ALL
  SELECT 'total_charges', quantile_cont(total_charges, 0.25), quantile_cont(total_charges, 0.75) FROM imputed),
bounds AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fences),
flagged AS (
  SELECT imputed.*,
         coalesce(monthly_charges BETWEEN (SELECT lower FROM bounds WHERE column_name = 'monthly_charges')
                                      AND (SELECT upper FROM bounds WHERE column_name = 'monthly_charges'), false)
     AND coalesce(total_charges BETWEEN (SELECT lower FROM bounds WHERE column_name = 'total_charges')
                                    AND (SELECT upper FROM bounds WHERE column_name = 'total_charges'), false) AS inside
  FROM imputed)
"""

CHURN_IMPUTE_GAPS_SQL = f"WITH {IMPUTED_CTE} SELECT * FROM imputed"

CHURN_OUTLIER_FENCES_SQL = f"""
WITH {IMPUTED_CTE}
SELECT b.column_name, b.q1, b.q3, b.lower, b.upper,
       CASE b.column_name
         WHEN 'monthly_charges' THEN (SELECT count(*) FROM imputed WHERE NOT coalesce(monthly_charges BETWEEN b.lower AND b.upper, false))
         ELSE (SELECT count(*) FROM imputed WHERE NOT coalesce(total_charges BETWEEN b.lower AND b.upper, false)) END AS n_outside
FROM bounds b
"""

CHURN_IQR_OUTLIERS_SQL = f"WITH {IMPUTED_CTE} SELECT customer_id, monthly_charges, total_charges FROM flagged WHERE NOT inside"

CLEAN_CHURN_TABLE_SQL = f"WITH {IMPUTED_CTE} SELECT * EXCLUDE (inside) FROM flagged WHERE inside"

CHURN_VALUE_COUNTS_SQL = f"""
WITH {CHURN_TABLE_CTE}
SELECT column_name, value, count(*) AS n
FROM (UNPIVOT (SELECT {", ".join(CHURN_TEXT_COLUMNS)} FROM churn) ON {", ".join(CHURN_TEXT_COLUMNS)}
      INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""

CHURN_COLUMN_ROLES_SQL = f"""
WITH {CHURN_TABLE_CTE},
v AS (SELECT column_name, value
      FROM (UNPIVOT (SELECT {", ".join(CHURN_TEXT_COLUMNS)} FROM churn) ON {", ".join(CHURN_TEXT_COLUMNS)}
            INTO NAME column_name VALUE value)),
d AS (SELECT column_name, count(DISTINCT value) AS k, max(value) AS hi, bool_and(value IN ('Yes', 'No')) AS yn
      FROM v GROUP BY column_name)
SELECT column_name, CASE WHEN k = 2 THEN 'binary' ELSE 'multi' END AS role, (k = 2 AND yn) AS is_yes_no,
       CASE WHEN k = 2 THEN hi END AS high_value
FROM d
"""

CHURN_DESCRIBE_NUMERIC_SQL = f"""
WITH {CHURN_TABLE_CTE},
v AS (SELECT 'monthly_charges' AS column_name, monthly_charges AS x FROM churn
      UNION ALL SELECT 'total_charges', total_charges FROM churn
      UNION ALL SELECT 'senior_citizen', CAST(senior_citizen AS DOUBLE) FROM churn
      UNION ALL SELECT 'target', CAST(target AS DOUBLE) FROM churn)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY column_name
"""

CHURN_COLUMNS_IN_ORDER = ["customer_id", "begin_date", "end_date", "type", "paperless_billing", "payment_method",
                          "monthly_charges", "total_charges", "internet_service", "online_security", "online_backup",
                          "device_protection", "tech_support", "streaming_tv", "streaming_movies", "gender",
                          "senior_citizen", "partner", "dependents", "multiple_lines", "target"]
_CHURN_TYPES = {"begin_date": "timestamp_ntz", "end_date": "timestamp_ntz", "monthly_charges": "double",
                "total_charges": "double", "senior_citizen": "int", "target": "int"}

CHURN_TABLE_PROFILE_SQL = f"""
WITH {CHURN_TABLE_CTE}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_CHURN_TYPES.get(c, 'string')}' AS data_type, {i + 1} AS position, "
    f"count(*) AS total_rows, count({c}) AS non_null FROM churn"
    for i, c in enumerate(CHURN_COLUMNS_IN_ORDER))}
"""

CHURN_COLUMN_CARDINALITIES_SQL = f"""
WITH {CHURN_TABLE_CTE},
d AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM churn"
                           for c in CHURN_TEXT_COLUMNS)})
SELECT column_name, distinct_values, count(*) OVER (PARTITION BY distinct_values) AS columns_with_same_count FROM d
"""

CHURN_PREVIEW_SQL = f"""
WITH {CHURN_TABLE_CTE}
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS LAST" for c in CHURN_COLUMNS_IN_ORDER)}) AS INT) AS rank, *
FROM churn
ORDER BY {", ".join(c + " ASC NULLS LAST" for c in CHURN_COLUMNS_IN_ORDER)}
LIMIT 5
"""

CHURN_DESCRIBE_BEGIN_DATE_SQL = """
WITH u AS (SELECT epoch_us(CAST(begin_date AS TIMESTAMP)) AS us FROM contracts WHERE begin_date IS NOT NULL)
SELECT count(us) AS n, make_timestamp(CAST(trunc(avg(us)) AS BIGINT)) AS mean, make_timestamp(min(us)) AS min,
       make_timestamp(CAST(trunc(quantile_cont(us, 0.25)) AS BIGINT)) AS q25,
       make_timestamp(CAST(trunc(quantile_cont(us, 0.5)) AS BIGINT)) AS q50,
       make_timestamp(CAST(trunc(quantile_cont(us, 0.75)) AS BIGINT)) AS q75, make_timestamp(max(us)) AS max
FROM u
"""

SOURCE_COLUMN_CATALOG_SQL = """
WITH c AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('contracts', 'internet', 'personal', 'phone') AND column_name NOT IN ('customer_id', 'index'))
SELECT table_name || '.' || column_name AS qualified_name, table_name, column_name, data_type,
       CAST(row_number() OVER (ORDER BY table_name || '.' || column_name) AS INT) AS position
FROM c
"""

_YES_NO = {"contracts": ["paperless_billing"],
           "internet": ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
                        "streaming_movies"],
           "personal": ["partner", "dependents"], "phone": ["multiple_lines"]}


def _validation_sql(t: str) -> str:
    bad_yn = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ('Yes', 'No'))" for c in _YES_NO[t])
    parts = [f"SELECT '{t}' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows, count(*) AS total_rows FROM {t}",
             f"SELECT '{t}', 'repeated_key', (SELECT coalesce(sum(n), 0) FROM (SELECT customer_id, count(*) AS n FROM {t} WHERE customer_id IS NOT NULL GROUP BY 1) WHERE n > 1), count(*) FROM {t}",
             f"SELECT '{t}', 'bad_yes_no', count(*) FILTER (WHERE {bad_yn}), count(*) FROM {t}"]
    if t == "contracts":
        parts += [
            r"SELECT 'contracts', 'bad_end_date', count(*) FILTER (WHERE end_date IS NOT NULL AND end_date <> 'No' AND NOT coalesce(regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(end_date AS TIMESTAMP) IS NOT NULL, false)), count(*) FROM contracts",
            "SELECT 'contracts', 'null_monthly_charges', count(*) FILTER (WHERE monthly_charges IS NULL), count(*) FROM contracts",
            "SELECT 'contracts', 'null_total_charges', count(*) FILTER (WHERE total_charges IS NULL), count(*) FROM contracts"]
    else:
        parts.append(f"SELECT '{t}', 'orphan_key', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM contracts WHERE customer_id IS NOT NULL)), count(*) FROM {t}")
    return " UNION ALL ".join(parts)


CHURN_SOURCE_VALIDATION_SQL = " UNION ALL ".join(_validation_sql(t) for t in ("contracts", "internet", "personal", "phone"))

CHURN_TABLE_SQL = f"WITH {CHURN_TABLE_CTE} SELECT * FROM churn"

CHURN_STAR_JOIN_CATALOG_SQL = """
SELECT c.customer_id, c.begin_date, c.end_date, c.monthly_charges, c.paperless_billing, c.payment_method,
       c.total_charges, c.type, i.device_protection, i.internet_service, i.online_backup, i.online_security,
       i.streaming_movies, i.streaming_tv, i.tech_support, p.dependents, p.gender, p.partner, p.senior_citizen,
       ph.multiple_lines
FROM contracts c
LEFT JOIN internet i ON i.customer_id = c.customer_id
LEFT JOIN personal p ON p.customer_id = c.customer_id
LEFT JOIN phone ph ON ph.customer_id = c.customer_id
"""

# Rows sharing a customer_id are copies, so keeping any one per key is exact.
SATELLITE_STREAM_DEDUP_SQL = "SELECT DISTINCT ON (customer_id) * FROM internet WHERE customer_id IS NOT NULL"

CHURN_BY_DEMOGRAPHICS_SQL = f"""
WITH {CHURN_TABLE_CTE}
SELECT gender, senior_citizen, count(*) AS customers, CAST(sum(target) AS BIGINT) AS churned,
       sum(target) / count(*) AS churn_rate
FROM churn GROUP BY gender, senior_citizen
"""

# Contracts with a usable end, as the months of joining and leaving (NULL: still there).
DATED_CONTRACTS_CTE = r"""
ends AS (SELECT *, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                        THEN TRY_CAST(end_date AS TIMESTAMP) END AS e FROM contracts),
dated AS (SELECT type, monthly_charges, date_trunc('month', begin_date) AS j, date_trunc('month', e) AS l
          FROM ends WHERE end_date = 'No' OR e >= begin_date)
"""

MONTHLY_CUSTOMER_MOVEMENTS_SQL = f"""
WITH {DATED_CONTRACTS_CTE},
months AS (SELECT unnest(generate_series((SELECT min(j) FROM dated), (SELECT max(greatest(j, coalesce(l, j))) FROM dated),
                                         INTERVAL 1 MONTH)) AS m),
g AS (SELECT m, count(*) FILTER (j < m AND (l IS NULL OR l >= m)) AS opening, count(*) FILTER (j = m) AS joined,
             count(*) FILTER (l = m) AS departed, count(*) FILTER (j <= m AND (l IS NULL OR l > m)) AS closing,
             coalesce(sum(monthly_charges) FILTER (j < m AND (l IS NULL OR l >= m)), 0) AS opening_revenue,
             coalesce(sum(monthly_charges) FILTER (j = m), 0) AS joined_revenue,
             coalesce(sum(monthly_charges) FILTER (l = m), 0) AS departed_revenue,
             coalesce(sum(monthly_charges) FILTER (j <= m AND (l IS NULL OR l > m)), 0) AS closing_revenue
      FROM months LEFT JOIN dated ON j <= m GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, * EXCLUDE (m),
       CASE WHEN opening + joined > 0 THEN departed / (opening + joined) END AS churn_rate FROM g
"""

CHURN_SURVIVAL_BY_CONTRACT_SQL = f"""
WITH {DATED_CONTRACTS_CTE},
t AS (SELECT type, l IS NOT NULL AS gone,
             datediff('month', j, coalesce(l, (SELECT max(greatest(j, coalesce(l, j))) FROM dated))) AS months FROM dated),
d AS (SELECT type, months, count(*) AS departed FROM t WHERE gone GROUP BY type, months),
r AS (SELECT d.type, d.months, count(*) AS at_risk, any_value(departed) AS departed
      FROM d JOIN t ON t.type = d.type AND t.months >= d.months GROUP BY d.type, d.months)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY type ORDER BY months) AS survival FROM r
"""
