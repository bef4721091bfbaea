"""Independent SQL statements of what several jobs return, for DuckDB.

Tests register the input tables as DuckDB views under their own names and
compare each job's rows with the statement here. The cleansing rules are
restated in DuckDB's dialect (RE2 patterns, ``try`` around date building),
not translated from the Spark expressions, so a shared mistake is unlikely.
"""

from __future__ import annotations


def lenient_int_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '\\s*([+-]?\\d+)(\\.\\d*)?\\s*') "
        f"THEN TRY_CAST(regexp_extract({x}, '^\\s*([+-]?\\d+)', 1) AS INTEGER) "
        f"WHEN regexp_full_match({x}, '\\s*[+-]?\\.\\d*\\s*') THEN 0 END"
    )


def short_date_sql(x: str, documented: bool = False) -> str:
    pat = "'^\\s*(\\d{1,2})/(\\d{1,2})/(\\d{1,4})(\\D.*)?$'"
    yt = f"regexp_extract({x}, {pat}, 3)"
    year = (
        f"CASE WHEN length({yt}) = 2 THEN CASE WHEN CAST({yt} AS INTEGER) < 45 "
        f"THEN 2000 + CAST({yt} AS INTEGER) ELSE 1900 + CAST({yt} AS INTEGER) END "
        f"ELSE CAST({yt} AS INTEGER) END"
    )
    parsed = (
        f"(CASE WHEN regexp_matches({x}, {pat}) THEN try(make_date({year}, "
        f"CAST(regexp_extract({x}, {pat}, 2) AS INTEGER), CAST(regexp_extract({x}, {pat}, 1) AS INTEGER))) END)"
    )
    if documented:
        return f"(CASE WHEN year({parsed}) > 2025 THEN CAST({parsed} - INTERVAL 100 YEAR AS DATE) ELSE {parsed} END)"
    return f"(CASE WHEN year({parsed}) <= 2025 THEN {parsed} END)"


def epoch_time_sql(x: str) -> str:
    n = lenient_int_sql(x)
    s = f"((({n}) % 86400 + 86400) % 86400)"
    return (
        f"lpad(CAST({s} // 3600 AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST(({s} % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST({s} % 60 AS VARCHAR), 2, '0')"
    )


def round_amount_sql(x: str) -> str:
    pat = "'\\s*[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|(?i:nan|inf|infinity))\\s*'"
    return f"(CASE WHEN regexp_full_match({x}, {pat}) THEN CAST(round(TRY_CAST(trim({x}) AS FLOAT)) AS DOUBLE) + 0.0 END)"


def gender_sql(x: str) -> str:
    return f"(CASE WHEN {x} = 'M' THEN 'Male' WHEN {x} = 'F' THEN 'Female' WHEN {x} = 'T' THEN 'Other' ELSE {x} END)"


CLEAN_TRANSACTIONS_SQL = f"""
SELECT transactionid AS transaction_id, customerid AS customer_id,
       {short_date_sql('transactiondate')} AS transaction_date,
       {epoch_time_sql('transactiontime')} AS transaction_time,
       {round_amount_sql('transactionamount_inr')} AS transaction_amount
FROM bank_transaction_raw
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customerid AS customer_id,
       {short_date_sql('customerdob')} AS birth_date,
       {gender_sql('custgender')} AS gender,
       custlocation AS location,
       {round_amount_sql('custaccountbalance')} AS account_balance
FROM bank_transaction_raw
"""

CLEAN_CAMPAIGN_SQL = f"""
SELECT loan_data_id, age, job, marital_id, education_id, "default",
       {lenient_int_sql("replace(balance, '$', ' ')")} AS balance,
       housing, loan, contact, day, month, duration,
       CAST(floor(duration / 365) AS INTEGER) AS duration_in_year,
       campaign, pdays AS days_since_last_campaign, previous AS previous_campaign_contacts,
       poutcome AS previous_campaign_outcome, subscribed_deposit, created_at, updated_at
FROM marketing_campaign_deposit
"""

DUPLICATE_BANK_LINES_SQL = """
SELECT file_name, line_no, count(*) AS copies
FROM bank_transaction_raw GROUP BY file_name, line_no HAVING count(*) > 1
"""

TRANSACTION_ID_CONFLICTS_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM bank_transaction_raw WHERE transactionid IS NOT NULL)
SELECT transactionid AS transaction_id, count(*) AS lines,
       count(DISTINCT transactionamount_inr) AS distinct_amounts,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM lines GROUP BY transactionid HAVING count(*) > 1
"""

CHECK_GENDER_DOMAIN_SQL = f"""
SELECT g AS gender, count(*) AS rows FROM (SELECT {gender_sql('custgender')} AS g FROM bank_transaction_raw)
WHERE g IS NOT NULL AND g NOT IN ('Male', 'Female', 'Other') GROUP BY g
"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT 'log_id' AS column_name, count(*) FILTER (WHERE log_id IS NULL) AS null_rows FROM etl_log_history
UNION ALL
SELECT 'etl_date', count(*) FILTER (WHERE etl_date IS NULL) FROM etl_log_history
"""

AUDIT_FAILURE_SUMMARY_SQL = """
SELECT process, table_name,
       count(*) FILTER (WHERE status = 'success') AS success_events,
       count(*) FILTER (WHERE status = 'failed') AS failed_events,
       max(etl_date) FILTER (WHERE status = 'success') AS last_success_at,
       max(etl_date) FILTER (WHERE status = 'failed') AS last_failure_at
FROM etl_log_history GROUP BY process, table_name
"""

AUDIT_DUPLICATE_EVENTS_SQL = """
SELECT step, process, status, source, table_name, etl_date, error_msg, count(*) AS copies
FROM etl_log_history GROUP BY ALL HAVING count(*) > 1
"""

ROW_COUNTS_SQL = """
SELECT 'bank_transaction_raw' AS table_name, count(*) AS rows FROM bank_transaction_raw
UNION ALL SELECT 'marketing_campaign_deposit', count(*) FROM marketing_campaign_deposit
UNION ALL SELECT 'education_status', count(*) FROM education_status
UNION ALL SELECT 'marital_status', count(*) FROM marital_status
UNION ALL SELECT 'dwh_customers', count(*) FROM dwh_customers
UNION ALL SELECT 'etl_log_history', count(*) FROM etl_log_history
"""

# The rows a full refresh writes: latest line per key, then the rules.
LOADED_TRANSACTIONS_SQL = f"""
WITH c AS (
  SELECT customerid AS customer_id, {gender_sql('custgender')} AS gender, custlocation AS location,
         row_number() OVER (PARTITION BY customerid ORDER BY file_name DESC, line_no DESC) AS rn
  FROM bank_transaction_raw WHERE customerid IS NOT NULL),
good_c AS (
  SELECT customer_id FROM c WHERE rn = 1
    AND (gender IS NULL OR gender IN ('Male', 'Female', 'Other'))
    AND length(customer_id) <= 50
    AND (location IS NULL OR length(rtrim(location)) <= 255)),
t AS (
  SELECT transactionid AS transaction_id, customerid AS customer_id,
         {short_date_sql('transactiondate')} AS transaction_date,
         {epoch_time_sql('transactiontime')} AS transaction_time,
         {round_amount_sql('transactionamount_inr')} AS transaction_amount,
         row_number() OVER (PARTITION BY transactionid ORDER BY file_name DESC, line_no DESC) AS rn
  FROM bank_transaction_raw WHERE transactionid IS NOT NULL)
SELECT transaction_id, customer_id, transaction_date, transaction_time, transaction_amount
FROM t WHERE rn = 1 AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM good_c))
"""

DAILY_TRANSACTION_TOTALS_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL})
SELECT transaction_date, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       coalesce(sum(transaction_amount) FILTER (WHERE NOT isnan(transaction_amount)), 0.0) AS total_amount
FROM tx WHERE transaction_date IS NOT NULL GROUP BY transaction_date
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL})
SELECT customer_id, count(*) AS transactions,
       coalesce(sum(transaction_amount) FILTER (WHERE NOT isnan(transaction_amount)), 0.0) AS total_amount,
       avg(transaction_amount) FILTER (WHERE NOT isnan(transaction_amount)) AS avg_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Job name -> statement, for the tests that run them.
STATEMENTS = {
    "duplicate_bank_lines": DUPLICATE_BANK_LINES_SQL,
    "transaction_id_conflicts": TRANSACTION_ID_CONFLICTS_SQL,
    "check_gender_domain": CHECK_GENDER_DOMAIN_SQL,
    "check_required_columns": CHECK_REQUIRED_COLUMNS_SQL,
    "audit_failure_summary": AUDIT_FAILURE_SUMMARY_SQL,
    "audit_duplicate_events": AUDIT_DUPLICATE_EVENTS_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "daily_transaction_totals": DAILY_TRANSACTION_TOTALS_SQL,
    "customer_spend_summary": CUSTOMER_SPEND_SUMMARY_SQL,
}


def canonical_sql(x: str) -> str:
    return f"upper(regexp_replace(trim(nfc_normalize({x}), ' \t\n\r'), '\\s+', ' ', 'g'))"


def over_limit_sql(x: str, n: int) -> str:
    return f"coalesce(length(rtrim({x}, ' ')) > {n}, false)"


DISTINCT_LINES = "(SELECT DISTINCT ON (file_name, line_no) * FROM bank_transaction_raw)"

PARSE_SHORT_DATES_SQL = f"""
SELECT file_name, line_no, {short_date_sql('customerdob')} AS birth_date,
       {short_date_sql('transactiondate')} AS transaction_date
FROM {DISTINCT_LINES}
"""

EPOCH_TIME_OF_DAY_SQL = f"""
SELECT file_name, line_no, {epoch_time_sql('transactiontime')} AS transaction_time FROM {DISTINCT_LINES}
"""

ROUND_AMOUNTS_SQL = f"""
SELECT file_name, line_no, {round_amount_sql('custaccountbalance')} AS account_balance,
       {round_amount_sql('transactionamount_inr')} AS transaction_amount
FROM {DISTINCT_LINES}
"""

RECODE_GENDER_SQL = f"""
SELECT file_name, line_no, {gender_sql('custgender')} AS gender FROM {DISTINCT_LINES}
"""

LENIENT_BALANCE_INT_SQL = f"""
SELECT loan_data_id, {lenient_int_sql("replace(balance, '$', ' ')")} AS balance FROM marketing_campaign_deposit
"""

DURATION_IN_YEARS_SQL = """
SELECT loan_data_id, CAST(floor(duration / 365) AS INTEGER) AS duration_in_year FROM marketing_campaign_deposit
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'customers' AS table_name, customerid AS key_value, count(*) AS occurrences
FROM bank_transaction_raw GROUP BY customerid HAVING customerid IS NULL OR count(*) > 1
UNION ALL
SELECT 'transactions', transactionid, count(*) FROM bank_transaction_raw
GROUP BY transactionid HAVING transactionid IS NULL OR count(*) > 1
UNION ALL
SELECT 'marketing_campaign_deposit', CAST(loan_data_id AS VARCHAR), count(*) FROM marketing_campaign_deposit
GROUP BY loan_data_id HAVING loan_data_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'education_status', CAST(education_id AS VARCHAR), count(*) FROM education_status
GROUP BY education_id HAVING education_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'marital_status', CAST(marital_id AS VARCHAR), count(*) FROM marital_status
GROUP BY marital_id HAVING marital_id IS NULL OR count(*) > 1
"""

CHECK_UNIQUE_VALUES_SQL = """
SELECT 'education_status' AS table_name, value, count(*) AS occurrences FROM education_status
WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
UNION ALL
SELECT 'marital_status', value, count(*) FROM marital_status
WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'marketing_campaign_deposit' AS child_table, 'marital_id' AS fk_column,
       CAST(marital_id AS VARCHAR) AS fk_value, count(*) AS orphan_rows
FROM marketing_campaign_deposit
WHERE marital_id IS NOT NULL AND marital_id NOT IN (SELECT marital_id FROM marital_status WHERE marital_id IS NOT NULL)
GROUP BY marital_id
UNION ALL
SELECT 'marketing_campaign_deposit', 'education_id', CAST(education_id AS VARCHAR), count(*)
FROM marketing_campaign_deposit
WHERE education_id IS NOT NULL AND education_id NOT IN (SELECT education_id FROM education_status WHERE education_id IS NOT NULL)
GROUP BY education_id
UNION ALL
SELECT 'bank_transaction_raw', 'customerid', customerid, count(*)
FROM bank_transaction_raw
WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customer_id FROM dwh_customers WHERE customer_id IS NOT NULL)
GROUP BY customerid
"""

CHECK_TEXT_LENGTHS_SQL = f"""
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 50 AS max_chars,
       count(*) FILTER (WHERE {over_limit_sql('customerid', 50)}) AS violations FROM bank_transaction_raw
UNION ALL SELECT 'customers', 'gender', 10, count(*) FILTER (WHERE {over_limit_sql(gender_sql('custgender'), 10)}) FROM bank_transaction_raw
UNION ALL SELECT 'customers', 'location', 255, count(*) FILTER (WHERE {over_limit_sql('custlocation', 255)}) FROM bank_transaction_raw
UNION ALL SELECT 'marketing_campaign_deposit', 'job', 100, count(*) FILTER (WHERE {over_limit_sql('job', 100)}) FROM marketing_campaign_deposit
UNION ALL SELECT 'marketing_campaign_deposit', 'contact', 50, count(*) FILTER (WHERE {over_limit_sql('contact', 50)}) FROM marketing_campaign_deposit
UNION ALL SELECT 'marketing_campaign_deposit', 'month', 10, count(*) FILTER (WHERE {over_limit_sql('month', 10)}) FROM marketing_campaign_deposit
UNION ALL SELECT 'marketing_campaign_deposit', 'previous_campaign_outcome', 50, count(*) FILTER (WHERE {over_limit_sql('poutcome', 50)}) FROM marketing_campaign_deposit
UNION ALL SELECT 'education_status', 'value', 50, count(*) FILTER (WHERE {over_limit_sql('value', 50)}) FROM education_status
UNION ALL SELECT 'marital_status', 'value', 50, count(*) FILTER (WHERE {over_limit_sql('value', 50)}) FROM marital_status
"""

LATE_ARRIVING_TRANSACTIONS_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, transactionid AS transaction_id,
         {short_date_sql('transactiondate')} AS transaction_date,
         try_strptime(regexp_extract(file_name, '(\\d{{8}})', 1), '%Y%m%d')::DATE AS arrival_date
  FROM {DISTINCT_LINES})
SELECT *, CAST(arrival_date - transaction_date AS INTEGER) AS days_late FROM l
WHERE transaction_date IS NOT NULL AND arrival_date - transaction_date > 3
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = f"""
WITH c AS (SELECT customerid AS customer_id, {short_date_sql('customerdob')} AS b,
                  {gender_sql('custgender')} AS g, custlocation AS l
           FROM bank_transaction_raw WHERE customerid IS NOT NULL)
SELECT customer_id, count(*) AS lines, count(DISTINCT b) AS birth_dates, count(DISTINCT g) AS genders,
       count(DISTINCT l) AS locations
FROM c GROUP BY customer_id HAVING count(DISTINCT b) > 1 OR count(DISTINCT g) > 1 OR count(DISTINCT l) > 1
"""

NORMALIZE_LOCATIONS_SQL = f"""
SELECT custlocation AS location_raw, {canonical_sql('custlocation')} AS location_canonical, count(*) AS lines
FROM bank_transaction_raw WHERE custlocation IS NOT NULL GROUP BY custlocation
"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank, customer_id, total_amount
FROM s ORDER BY total_amount DESC, customer_id LIMIT 100
"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL})
SELECT CAST(substr(transaction_time, 1, 2) AS INTEGER) AS hour, count(*) AS transactions,
       coalesce(sum(transaction_amount) FILTER (WHERE NOT isnan(transaction_amount)), 0.0) AS total_amount
FROM tx WHERE transaction_time IS NOT NULL GROUP BY 1
"""

ROLLING_30DAY_SPEND_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL}),
d AS (SELECT customer_id, transaction_date,
             coalesce(sum(transaction_amount) FILTER (WHERE NOT isnan(transaction_amount)), 0.0) AS day_amount,
             count(*) AS n
      FROM tx WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, transaction_date, day_amount,
       sum(day_amount) OVER w AS spend_30d, sum(n) OVER w AS transactions_30d
FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date
                    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

DORMANT_CUSTOMERS_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL})
SELECT c.customer_id,
       (SELECT max(t.transaction_date) FROM tx t WHERE t.customer_id = c.customer_id
          AND t.transaction_date < DATE '2025-01-01') AS last_transaction_date
FROM dwh_customers c
WHERE NOT EXISTS (SELECT 1 FROM tx t WHERE t.customer_id = c.customer_id
                  AND t.transaction_date >= DATE '2025-01-01' - INTERVAL 90 DAY
                  AND t.transaction_date < DATE '2025-01-01')
"""

LOADED_CUSTOMERS_SQL = f"""
WITH c AS (
  SELECT customerid AS customer_id, {short_date_sql('customerdob')} AS birth_date,
         {gender_sql('custgender')} AS gender, custlocation AS location,
         {round_amount_sql('custaccountbalance')} AS account_balance,
         row_number() OVER (PARTITION BY customerid ORDER BY file_name DESC, line_no DESC) AS rn
  FROM bank_transaction_raw WHERE customerid IS NOT NULL)
SELECT customer_id, birth_date, gender, location, account_balance FROM c
WHERE rn = 1 AND (gender IS NULL OR gender IN ('Male', 'Female', 'Other'))
  AND length(customer_id) <= 50 AND (location IS NULL OR length(rtrim(location, ' ')) <= 255)
"""

TRANSACTIONS_WITH_CUSTOMER_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL}), c AS ({LOADED_CUSTOMERS_SQL})
SELECT tx.*, c.birth_date, c.gender, c.location FROM tx LEFT JOIN c USING (customer_id)
"""

MONTH_END_BALANCES_SQL = f"""
WITH l AS (SELECT customerid AS customer_id, {short_date_sql('transactiondate')} AS d, file_name, line_no,
                  {round_amount_sql('custaccountbalance')} AS balance
           FROM bank_transaction_raw WHERE customerid IS NOT NULL),
m AS (SELECT *, CAST(date_trunc('month', d) AS DATE) AS month,
             row_number() OVER (PARTITION BY customer_id, date_trunc('month', d)
                                ORDER BY d DESC, file_name DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY customer_id, date_trunc('month', d)) AS lines
      FROM l WHERE d IS NOT NULL)
SELECT customer_id, month, balance, lines FROM m WHERE rn = 1
"""

CAMPAIGN_WITH_LOOKUPS_SQL = f"""
WITH c AS ({CLEAN_CAMPAIGN_SQL})
SELECT c.loan_data_id, c.age, c.job, c.balance, c.duration, c.campaign, c.previous_campaign_outcome,
       c.subscribed_deposit, m.value AS marital_status, e.value AS education_status
FROM c LEFT JOIN marital_status m ON c.marital_id = m.marital_id
       LEFT JOIN education_status e ON c.education_id = e.education_id
"""

CAMPAIGN_CONVERSION_BY_MONTH_SQL = """
SELECT lower(month) AS month, contact, count(*) AS contacts,
       count(*) FILTER (WHERE subscribed_deposit) AS subscribed,
       count(*) FILTER (WHERE subscribed_deposit) / count(*) AS rate, avg(duration) AS avg_duration
FROM marketing_campaign_deposit GROUP BY 1, 2
"""

CAMPAIGN_CONVERSION_BY_SEGMENT_SQL = f"""
WITH c AS ({CAMPAIGN_WITH_LOOKUPS_SQL})
SELECT CASE grouping(job, marital_status, education_status) WHEN 0 THEN 'segment' WHEN 3 THEN 'job' ELSE 'total' END AS level,
       job, marital_status, education_status, count(*) AS contacts,
       count(*) FILTER (WHERE subscribed_deposit) AS subscribed,
       count(*) FILTER (WHERE subscribed_deposit) / count(*) AS rate
FROM c GROUP BY GROUPING SETS ((job, marital_status, education_status), (job), ())
"""

QUARANTINE_BANK_ROWS_SQL = f"""
WITH l AS (SELECT * FROM {DISTINCT_LINES}),
r AS (SELECT file_name, line_no, transactionid AS transaction_id, list_sort(list_filter([
  CASE WHEN transactionid IS NULL THEN 'missing_transaction_id' END,
  CASE WHEN customerid IS NULL THEN 'missing_customer_id' END,
  CASE WHEN transactiondate IS NOT NULL AND {short_date_sql('transactiondate')} IS NULL THEN 'bad_transaction_date' END,
  CASE WHEN customerdob IS NOT NULL AND {short_date_sql('customerdob')} IS NULL THEN 'bad_birth_date' END,
  CASE WHEN transactiontime IS NOT NULL AND ({epoch_time_sql('transactiontime')}) IS NULL THEN 'bad_time' END,
  CASE WHEN transactionamount_inr IS NOT NULL AND coalesce(isnan({round_amount_sql('transactionamount_inr')}), true) THEN 'bad_amount' END,
  CASE WHEN custaccountbalance IS NOT NULL AND coalesce(isnan({round_amount_sql('custaccountbalance')}), true) THEN 'bad_balance' END,
  CASE WHEN {gender_sql('custgender')} NOT IN ('Male', 'Female', 'Other') THEN 'bad_gender' END,
  CASE WHEN {over_limit_sql('custlocation', 255)} THEN 'long_location' END], lambda x: x IS NOT NULL)) AS reasons
  FROM l)
SELECT * FROM r WHERE len(reasons) > 0
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH s AS ({CUSTOMER_SPEND_SUMMARY_SQL}),
b AS (SELECT customer_id, CAST(DATE '2025-01-01' - last_date AS INTEGER) AS recency_days,
             transactions AS frequency, total_amount AS monetary FROM s WHERE last_date IS NOT NULL),
p AS (SELECT *, count(*) OVER () AS n,
             row_number() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
             row_number() OVER (ORDER BY frequency, customer_id) AS pf,
             row_number() OVER (ORDER BY monetary, customer_id) AS pm FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
FROM p
"""

CUSTOMER_SCD2_HISTORY_SQL = f"""
WITH l AS (SELECT customerid AS customer_id, {short_date_sql('transactiondate')} AS d, file_name, line_no,
                  {gender_sql('custgender')} AS gender, {canonical_sql('custlocation')} AS location
           FROM bank_transaction_raw WHERE customerid IS NOT NULL),
o AS (SELECT *, lag(gender) OVER w AS pg, lag(location) OVER w AS pl, row_number() OVER w AS rn
      FROM l WHERE d IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY d, file_name, line_no)),
v AS (SELECT * FROM o WHERE rn = 1 OR pg IS DISTINCT FROM gender OR pl IS DISTINCT FROM location)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, gender, location, d AS valid_from,
       lead(d) OVER w AS valid_to, lead(d) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY d, file_name, line_no)
"""

SCRUB_AUDIT_CREDENTIALS_SQL = r"""
SELECT log_id, regexp_replace(regexp_replace(error_msg, '(?i)(password=)[^\s&;"]*', '\1***', 'g'),
                              '(://[^:/@\s]*:)[^@\s]*(@)', '\1***\2', 'g') AS error_msg
FROM etl_log_history
"""

STATEMENTS.update({
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "check_unique_values": CHECK_UNIQUE_VALUES_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_text_lengths": CHECK_TEXT_LENGTHS_SQL,
    "late_arriving_transactions": LATE_ARRIVING_TRANSACTIONS_SQL,
    "customer_attribute_conflicts": CUSTOMER_ATTRIBUTE_CONFLICTS_SQL,
    "top_customers_by_amount": TOP_CUSTOMERS_BY_AMOUNT_SQL,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE_SQL,
    "rolling_30day_spend": ROLLING_30DAY_SPEND_SQL,
    "dormant_customers": DORMANT_CUSTOMERS_SQL,
    "transactions_with_customer": TRANSACTIONS_WITH_CUSTOMER_SQL,
    "month_end_balances": MONTH_END_BALANCES_SQL,
    "campaign_with_lookups": CAMPAIGN_WITH_LOOKUPS_SQL,
    "campaign_conversion_by_month": CAMPAIGN_CONVERSION_BY_MONTH_SQL,
    "campaign_conversion_by_segment": CAMPAIGN_CONVERSION_BY_SEGMENT_SQL,
    "quarantine_bank_rows": QUARANTINE_BANK_ROWS_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "customer_scd2_history": CUSTOMER_SCD2_HISTORY_SQL,
    "scrub_audit_credentials": SCRUB_AUDIT_CREDENTIALS_SQL,
})


def decimal_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') THEN TRY_CAST(trim({x}) AS DECIMAL(18,2)) END)"


def packed_time_sql(x: str) -> str:
    n = f"({lenient_int_sql(x)})"
    ok = f"({n} BETWEEN 0 AND 235959 AND {n} // 10000 < 24 AND ({n} // 100) % 100 < 60 AND {n} % 100 < 60)"
    return (
        f"(CASE WHEN {ok} THEN lpad(CAST({n} // 10000 AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST(({n} // 100) % 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST({n} % 100 AS VARCHAR), 2, '0') END)"
    )


CLEAN_CUSTOMERS_DOCUMENTED_SQL = f"""
SELECT customerid AS customer_id, {short_date_sql('customerdob', documented=True)} AS birth_date,
       CASE WHEN custgender = 'M' THEN 'Male' WHEN custgender = 'F' THEN 'Female' ELSE 'Other' END AS gender,
       custlocation AS location, {decimal_sql('custaccountbalance')} AS account_balance
FROM bank_transaction_raw
"""

CLEAN_TRANSACTIONS_DOCUMENTED_SQL = f"""
SELECT transactionid AS transaction_id, customerid AS customer_id,
       {short_date_sql('transactiondate', documented=True)} AS transaction_date,
       {packed_time_sql('transactiontime')} AS transaction_time,
       {decimal_sql('transactionamount_inr')} AS transaction_amount
FROM bank_transaction_raw
"""

CLEAN_CAMPAIGN_DOCUMENTED_SQL = CLEAN_CAMPAIGN_SQL.replace("replace(balance, '$', ' ')", "replace(balance, '$', '')")

LOAD_CUSTOMERS_SQL = f"""
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM ({LOADED_CUSTOMERS_SQL})
"""

LOAD_TRANSACTIONS_SQL = f"""
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS created_at, TIMESTAMP '2025-01-01 00:00:00' AS updated_at
FROM ({LOADED_TRANSACTIONS_SQL})
"""

LOCATION_SPEND_RANKING_SQL = f"""
WITH good AS (SELECT customer_id FROM ({LOADED_CUSTOMERS_SQL})),
t AS (SELECT transactionid, customerid, custlocation, {round_amount_sql('transactionamount_inr')} AS amount,
             row_number() OVER (PARTITION BY transactionid ORDER BY file_name DESC, line_no DESC) AS rn
      FROM bank_transaction_raw WHERE transactionid IS NOT NULL),
k AS (SELECT * FROM t WHERE rn = 1 AND (customerid IS NULL OR customerid IN (SELECT customer_id FROM good))
        AND custlocation IS NOT NULL),
g AS (SELECT {canonical_sql('custlocation')} AS location, count(*) AS transactions,
             coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0) AS total_amount FROM k GROUP BY 1)
SELECT location, transactions, total_amount, CAST(dense_rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS rank FROM g
"""

AGE_BAND_BALANCE_SUMMARY_SQL = f"""
WITH c AS ({LOADED_CUSTOMERS_SQL}),
a AS (SELECT *, 2025 - year(birth_date) - CASE WHEN strftime(birth_date, '%m%d') > '0101' THEN 1 ELSE 0 END AS age FROM c)
SELECT CAST(10 * floor(age / 10) AS INTEGER) AS band_start, gender, count(*) AS customers,
       avg(account_balance) FILTER (WHERE NOT isnan(account_balance)) AS avg_balance
FROM a GROUP BY ALL
"""

RESUME_FAILED_LOADS_SQL = """
WITH t(table_name) AS (VALUES ('customers'), ('transactions'), ('education_status'), ('marital_status'),
                              ('marketing_campaign_deposit')),
l AS (SELECT table_name, max(etl_date) FILTER (WHERE status = 'success') AS last_success,
             max(etl_date) FILTER (WHERE status = 'failed') AS last_failure
      FROM etl_log_history WHERE process = 'load' GROUP BY table_name),
o AS (SELECT t.table_name, l.last_success, l.last_failure,
             l.last_success IS NULL OR coalesce(l.last_failure >= l.last_success, false) AS own
      FROM t LEFT JOIN l USING (table_name))
SELECT table_name, last_success, last_failure,
       own OR (table_name = 'transactions' AND (SELECT own FROM o WHERE table_name = 'customers'))
           OR (table_name = 'marketing_campaign_deposit' AND (SELECT bool_or(own) FROM o
               WHERE table_name IN ('education_status', 'marital_status'))) AS reload
FROM o
"""

SOURCE_TARGET_RECONCILIATION_SQL = f"""
WITH c AS ({LOADED_CUSTOMERS_SQL}),
cbad AS (SELECT DISTINCT customerid FROM bank_transaction_raw WHERE customerid IS NOT NULL
         AND customerid NOT IN (SELECT customer_id FROM c)),
tx AS ({LOADED_TRANSACTIONS_SQL}),
tbad AS (SELECT DISTINCT transactionid FROM bank_transaction_raw WHERE transactionid IS NOT NULL
         AND transactionid NOT IN (SELECT transaction_id FROM tx)),
camp AS (SELECT * FROM marketing_campaign_deposit m
         WHERE (marital_id IS NULL OR marital_id IN (SELECT marital_id FROM marital_status))
           AND (education_id IS NULL OR education_id IN (SELECT education_id FROM education_status))
           AND NOT {over_limit_sql('job', 100)} AND NOT {over_limit_sql('contact', 50)}
           AND NOT {over_limit_sql('month', 10)} AND NOT {over_limit_sql('poutcome', 50)}),
r AS (
  SELECT 'education_status' AS table_name, (SELECT count(*) FROM education_status) AS source_rows,
         (SELECT count(*) FROM education_status) AS loaded_rows, 0 AS rejected_rows
  UNION ALL SELECT 'marital_status', (SELECT count(*) FROM marital_status), (SELECT count(*) FROM marital_status), 0
  UNION ALL SELECT 'marketing_campaign_deposit', (SELECT count(*) FROM marketing_campaign_deposit),
         (SELECT count(*) FROM camp), (SELECT count(*) FROM marketing_campaign_deposit) - (SELECT count(*) FROM camp)
  UNION ALL SELECT 'customers', (SELECT count(*) FROM bank_transaction_raw), (SELECT count(*) FROM c),
         (SELECT count(*) FROM bank_transaction_raw WHERE customerid IS NULL OR customerid IN (SELECT customerid FROM cbad))
  UNION ALL SELECT 'transactions', (SELECT count(*) FROM bank_transaction_raw), (SELECT count(*) FROM tx),
         (SELECT count(*) FROM bank_transaction_raw WHERE transactionid IS NULL OR transactionid IN (SELECT transactionid FROM tbad)))
SELECT table_name, source_rows, loaded_rows, rejected_rows, source_rows - loaded_rows - rejected_rows AS superseded_rows FROM r
"""

# Columns of each input table, in stored order, for the per-column profiles.
TABLE_COLUMNS = {
    "bank_transaction_raw": ["transactionid", "customerid", "customerdob", "custgender", "custlocation",
                             "custaccountbalance", "transactiondate", "transactiontime",
                             "transactionamount_inr", "file_name", "line_no"],
    "marketing_campaign_deposit": ["loan_data_id", "age", "job", "marital_id", "education_id", "default",
                                   "balance", "housing", "loan", "contact", "day", "month", "duration",
                                   "campaign", "pdays", "previous", "poutcome", "subscribed_deposit",
                                   "created_at", "updated_at"],
    "education_status": ["education_id", "value", "created_at", "updated_at"],
    "marital_status": ["marital_id", "value", "created_at", "updated_at"],
    "dwh_customers": ["customer_id", "birth_date", "gender", "location", "account_balance", "created_at",
                      "updated_at"],
    "etl_log_history": ["log_id", "step", "process", "status", "source", "table_name", "etl_date", "error_msg"],
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE "{c}" IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*), 2) END AS null_pct
FROM {t}"""
    for t, cols in TABLE_COLUMNS.items()
    for c in cols
)

_INVALID = {
    "transactionid": "false",
    "customerid": "false",
    "customerdob": f"{short_date_sql('customerdob')} IS NULL",
    "custgender": f"{gender_sql('custgender')} NOT IN ('Male', 'Female', 'Other')",
    "custlocation": over_limit_sql("custlocation", 255),
    "custaccountbalance": f"coalesce(isnan({round_amount_sql('custaccountbalance')}), true)",
    "transactiondate": f"{short_date_sql('transactiondate')} IS NULL",
    "transactiontime": f"({epoch_time_sql('transactiontime')}) IS NULL",
    "transactionamount_inr": f"coalesce(isnan({round_amount_sql('transactionamount_inr')}), true)",
}

DATA_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {cond}) AS invalid_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * (count(*) - count(*) FILTER (WHERE {c} IS NULL)
            - count(*) FILTER (WHERE {c} IS NOT NULL AND {cond})) / count(*), 2) END AS valid_pct
FROM bank_transaction_raw"""
    for c, cond in _INVALID.items()
)

FEED_ARRIVAL_LAG_PROFILE_SQL = f"""
SELECT file_name, CAST(try_strptime(regexp_extract(file_name, '(\\d{{8}})', 1), '%Y%m%d')::DATE
                       - {short_date_sql('transactiondate')} AS INTEGER) AS days_late, count(*) AS lines
FROM {DISTINCT_LINES} GROUP BY ALL
"""


def rule_impact_sql(table: str, column: str, source: str, now: str, then: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE a <> b) AS changed_rows,
       count(*) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS gained_rows,
       count(*) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS lost_rows
FROM (SELECT {now} AS a, {then} AS b FROM {source})
"""


def amount_or_null_sql(x: str) -> str:
    return f"(CASE WHEN NOT isnan({round_amount_sql(x)}) THEN {round_amount_sql(x)} END)"


MAPPING_RULE_IMPACT_SQL = " UNION ALL ".join(
    rule_impact_sql(table, column, "bank_transaction_raw", now, then)
    for table, column, now, then in (
        ("customers", "birth_date", short_date_sql("customerdob"), short_date_sql("customerdob", documented=True)),
        ("customers", "gender", gender_sql("custgender"),
         "CASE WHEN custgender = 'M' THEN 'Male' WHEN custgender = 'F' THEN 'Female' ELSE 'Other' END"),
        ("customers", "account_balance", amount_or_null_sql("custaccountbalance"), decimal_sql("custaccountbalance")),
        ("transactions", "transaction_date", short_date_sql("transactiondate"), short_date_sql("transactiondate", documented=True)),
        ("transactions", "transaction_time", epoch_time_sql("transactiontime"), packed_time_sql("transactiontime")),
        ("transactions", "transaction_amount", amount_or_null_sql("transactionamount_inr"), decimal_sql("transactionamount_inr")),
    )
) + " UNION ALL " + rule_impact_sql(
    "marketing_campaign_deposit", "balance", "marketing_campaign_deposit",
    lenient_int_sql("replace(balance, '$', ' ')"), lenient_int_sql("replace(balance, '$', '')"),
)

TRANSACTION_BURSTS_SQL = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY transactionid ORDER BY file_name DESC, line_no DESC) AS rn
           FROM bank_transaction_raw WHERE transactionid IS NOT NULL),
m AS (SELECT customerid AS customer_id, {short_date_sql('transactiondate')} + CAST({packed_time_sql('transactiontime')} AS TIME) AS t,
             {decimal_sql('transactionamount_inr')} AS amount FROM l WHERE rn = 1 AND customerid IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) <= INTERVAL 60 MINUTE AS near FROM m WHERE t IS NOT NULL),
b AS (SELECT *, count(*) FILTER (WHERE near IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT customer_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM b GROUP BY customer_id, burst HAVING count(*) >= 3
"""

ETL_RUN_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT etl_date AS started_at FROM etl_log_history
           WHERE step = 'sources' AND process = 'extraction' AND table_name = 'education_status'),
r AS (SELECT started_at, max(etl_date) AS last_event_at,
             CAST(count(DISTINCT table_name) FILTER (WHERE process = 'load' AND status = 'success' AND table_name IN
               ('customers', 'transactions', 'education_status', 'marital_status', 'marketing_campaign_deposit')) AS INTEGER) AS tables_loaded,
             coalesce(list_sort(list(DISTINCT table_name) FILTER (WHERE status = 'failed' AND table_name IS NOT NULL)), []) AS failed_tables,
             count(*) FILTER (WHERE status = 'failed') AS failures
      FROM etl_log_history e ASOF JOIN s ON e.etl_date >= s.started_at GROUP BY started_at)
SELECT started_at, last_event_at, tables_loaded, failed_tables, tables_loaded = 5 AND failures = 0 AS complete FROM r
"""

STATEMENTS.update({
    "load_customers": LOAD_CUSTOMERS_SQL,
    "load_transactions": LOAD_TRANSACTIONS_SQL,
    "location_spend_ranking": LOCATION_SPEND_RANKING_SQL,
    "age_band_balance_summary": AGE_BAND_BALANCE_SUMMARY_SQL,
    "resume_failed_loads": RESUME_FAILED_LOADS_SQL,
    "source_target_reconciliation": SOURCE_TARGET_RECONCILIATION_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "data_quality_scorecard": DATA_QUALITY_SCORECARD_SQL,
    "feed_arrival_lag_profile": FEED_ARRIVAL_LAG_PROFILE_SQL,
    "mapping_rule_impact": MAPPING_RULE_IMPACT_SQL,
    "transaction_bursts": TRANSACTION_BURSTS_SQL,
    "etl_run_history": ETL_RUN_HISTORY_SQL,
})

FEED_LINE_OUTCOMES_SQL = f"""
WITH good AS (SELECT customer_id FROM ({LOADED_CUSTOMERS_SQL})),
l AS (SELECT file_name, line_no, customerid, transactionid,
             row_number() OVER (PARTITION BY customerid ORDER BY file_name DESC, line_no DESC) AS rn,
             first_value(customerid) OVER t AS owner, first_value(file_name) OVER t AS f, first_value(line_no) OVER t AS n
      FROM {DISTINCT_LINES} WINDOW t AS (PARTITION BY transactionid ORDER BY file_name DESC, line_no DESC)),
j AS (SELECT *, customerid IS NULL OR customerid NOT IN (SELECT customer_id FROM good) AS no_customer,
             transactionid IS NULL OR (owner IS NOT NULL AND owner NOT IN (SELECT customer_id FROM good)) AS no_transaction FROM l)
SELECT file_name, line_no,
       CASE WHEN no_customer THEN 'quarantined' WHEN rn = 1 THEN 'loaded' ELSE 'superseded' END AS customers_outcome,
       CASE WHEN no_transaction THEN 'quarantined' WHEN f = file_name AND n = line_no THEN 'loaded' ELSE 'superseded' END AS transactions_outcome,
       CASE WHEN NOT no_transaction THEN f END AS current_file_name, CASE WHEN NOT no_transaction THEN n END AS current_line_no
FROM j
"""

POINT_IN_TIME_MART_SQL = f"""
WITH tx AS ({LOADED_TRANSACTIONS_SQL}), v AS ({CUSTOMER_SCD2_HISTORY_SQL}),
p AS (SELECT transaction_id, max(version) AS version FROM tx JOIN v ON tx.customer_id = v.customer_id AND valid_from <= transaction_date GROUP BY ALL)
SELECT transaction_id, tx.customer_id, transaction_date, transaction_amount, p.version, v.gender, v.location
FROM tx LEFT JOIN p USING (transaction_id) LEFT JOIN v ON v.customer_id = tx.customer_id AND v.version = p.version
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
           FROM ({LOADED_TRANSACTIONS_SQL}) WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS customers,
       cohort_size, count(*) / cohort_size AS share
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

STATEMENTS.update({
    "feed_line_outcomes": FEED_LINE_OUTCOMES_SQL,
    "point_in_time_mart": POINT_IN_TIME_MART_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
})
