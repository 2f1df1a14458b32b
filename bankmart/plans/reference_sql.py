"""Reference SQL (DuckDB dialect) stating what the jobs return, over views
named after the feeds (txn_feed, txn_updates, accounts, customers, loans,
cards, fraud_labels, branches).  The test suite runs each statement and
compares it with the Spark job of the same name, row for row.

The statements are written independently of the Spark code: plain
window functions and joins, with decimals kept exact and NULL ordering
spelled out where DuckDB's default differs from Spark's.
"""

from __future__ import annotations

# Feed rows with their delivery date, deduplicated, corrected, standardised,
# validated and labelled: the building blocks of the statements below.
_SILVER_CTES = r"""
feed AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS ingest_date
  FROM txn_feed),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id
                                 ORDER BY ingest_date ASC NULLS LAST, source_file, line_no) AS rn
    FROM feed) WHERE rn = 1),
corrected AS (
  SELECT txn_id, account_id, txn_ts, amount, currency, channel, merchant_category, txn_type,
         counterparty_account, status, device_id, city, 'ORIGINAL' AS record_source
  FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM txn_updates u WHERE u.txn_id = d.txn_id)
  UNION ALL
  SELECT txn_id, account_id, txn_ts, amount, currency, channel, merchant_category, txn_type,
         counterparty_account, status, device_id, city, 'CORRECTION' FROM txn_updates),
std AS (
  SELECT txn_id, account_id,
         CASE WHEN regexp_full_match(txn_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN TRY_CAST(replace(txn_ts, 'T', ' ') AS TIMESTAMP) END AS txn_ts,
         amount, currency, upper(trim(channel)) AS channel,
         CASE WHEN merchant_category IS NULL OR trim(merchant_category) = '' THEN 'UNKNOWN'
              ELSE merchant_category END AS merchant_category,
         txn_type, counterparty_account, status, device_id, city, record_source
  FROM corrected),
checked AS (
  SELECT s.*, CAST(s.txn_ts AS DATE) AS posting_date, a.customer_id, a.branch_code,
         CASE WHEN s.amount < 0 THEN 'NEGATIVE_AMOUNT'
              WHEN a.customer_id IS NULL THEN 'ORPHAN_ACCOUNT' END AS bad_reason
  FROM std s LEFT JOIN accounts a ON s.account_id = a.account_id),
silver AS (
  SELECT c.txn_id, c.account_id, c.customer_id, c.branch_code, c.txn_ts, c.posting_date, c.amount,
         c.channel, c.merchant_category, c.txn_type, c.status,
         coalesce(l.is_fraud = 1, false) AS is_fraud, l.fraud_type, c.record_source
  FROM checked c LEFT JOIN fraud_labels l ON c.txn_id = l.txn_id
  WHERE c.bad_reason IS NULL),
ok AS (SELECT * FROM silver WHERE status = 'SUCCESS')
"""


def _with(body: str) -> str:
    return "WITH " + _SILVER_CTES.strip() + "\n" + body.strip()


DEDUP_TRANSACTIONS = _with("SELECT * FROM dedup")

APPLY_CORRECTIONS = _with("SELECT * FROM corrected")

STANDARDIZE_TRANSACTIONS = _with("""
SELECT txn_id, account_id, txn_ts, CAST(txn_ts AS DATE) AS posting_date, amount, currency, channel,
       merchant_category, txn_type, counterparty_account, status, device_id, city, record_source
FROM std""")

QUARANTINE_TRANSACTIONS = _with("""
SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount, bad_reason
FROM checked WHERE bad_reason IS NOT NULL""")

BUILD_SILVER_TRANSACTIONS = _with("SELECT * FROM silver")

BUILD_SILVER_CUSTOMERS = """
SELECT *, CAST(2026 - dob_year AS INTEGER) AS age,
       CASE WHEN 2026 - dob_year BETWEEN 18 AND 24 THEN '18-24'
            WHEN 2026 - dob_year BETWEEN 25 AND 34 THEN '25-34'
            WHEN 2026 - dob_year BETWEEN 35 AND 44 THEN '35-44'
            WHEN 2026 - dob_year BETWEEN 45 AND 59 THEN '45-59'
            ELSE '60+' END AS age_band
FROM customers"""

BUILD_SILVER_LOANS = """
SELECT *, CASE WHEN status = 'CLOSED' THEN 'CLOSED'
               WHEN dpd = 0 THEN 'STANDARD'
               WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0'
               WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1'
               WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2'
               WHEN dpd > 90 THEN 'NPA' END AS asset_class
FROM loans"""

ACCOUNT_SUMMARY = """
SELECT customer_id, CAST(count(account_id) AS BIGINT) AS num_accounts,
       TRY_CAST(sum(CASE WHEN status <> 'CLOSED' THEN balance END) AS DECIMAL(18,2)) AS total_balance
FROM accounts GROUP BY customer_id"""

TRANSACTION_SUMMARY = _with("""
SELECT customer_id, CAST(count(txn_id) AS BIGINT) AS txn_count,
       TRY_CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS debit_amount,
       TRY_CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS credit_amount
FROM ok GROUP BY customer_id""")

PREFERRED_CHANNEL = _with("""
SELECT customer_id, channel AS preferred_channel FROM (
  SELECT customer_id, channel,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel ASC NULLS FIRST) AS rn
  FROM (SELECT customer_id, channel, count(txn_id) AS n FROM ok GROUP BY customer_id, channel))
WHERE rn = 1""")

LOAN_SUMMARY = """
SELECT customer_id, CAST(count(loan_id) AS BIGINT) AS active_loans,
       TRY_CAST(sum(outstanding) AS DECIMAL(18,2)) AS loan_outstanding,
       TRY_CAST(sum(emi) AS DECIMAL(18,2)) AS monthly_emi, max(dpd) AS max_dpd
FROM loans WHERE status = 'ACTIVE' GROUP BY customer_id"""

CARD_SUMMARY = """
SELECT customer_id, CAST(count(card_id) AS BIGINT) AS active_cards
FROM cards WHERE status = 'ACTIVE' GROUP BY customer_id"""

FRAUD_SUMMARY = _with("""
SELECT customer_id, CAST(count(txn_id) AS BIGINT) AS fraud_txn_count
FROM silver WHERE is_fraud GROUP BY customer_id""")

CHANNEL_FRAUD_DAILY = _with("""
SELECT posting_date, channel, CAST(count(txn_id) AS BIGINT) AS txn_count,
       TRY_CAST(sum(amount) AS DECIMAL(18,2)) AS txn_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       TRY_CAST(sum(CASE WHEN is_fraud THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS fraud_amount,
       CASE WHEN count(txn_id) > 0 THEN
         CAST(round(CAST(count(*) FILTER (WHERE is_fraud) * 10000 AS DECIMAL(38,0))
                    / CAST(count(txn_id) AS DECIMAL(38,0)), 1) AS DOUBLE) END AS fraud_rate_bps
FROM ok GROUP BY posting_date, channel""")

BRANCH_DAILY_VOLUME = _with("""
SELECT o.branch_code, o.posting_date, b.branch_name, b.region, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN amount END), 0) AS DECIMAL(28,2)) AS debit_amount,
       CAST(coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN amount END), 0) AS DECIMAL(28,2)) AS credit_amount
FROM ok o LEFT JOIN branches b ON o.branch_code = b.branch_code
GROUP BY o.branch_code, o.posting_date, b.branch_name, b.region""")

DAILY_SPEND_CUBE = _with("""
SELECT CAST(grouping(posting_date, channel, txn_type) AS INTEGER) AS mask, posting_date, channel, txn_type,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ok GROUP BY CUBE (posting_date, channel, txn_type)""")

CUSTOMER_CHANNEL_PIVOT = _with("""
SELECT customer_id,
       CAST(count(*) FILTER (WHERE channel = 'UPI') AS BIGINT) AS upi,
       CAST(count(*) FILTER (WHERE channel = 'POS') AS BIGINT) AS pos,
       CAST(count(*) FILTER (WHERE channel = 'ATM') AS BIGINT) AS atm,
       CAST(count(*) FILTER (WHERE channel = 'NETBANKING') AS BIGINT) AS netbanking,
       CAST(count(*) FILTER (WHERE channel = 'IMPS') AS BIGINT) AS imps,
       CAST(count(*) FILTER (WHERE channel = 'CARD_ONLINE') AS BIGINT) AS card_online,
       CAST(count(*) FILTER (WHERE channel = 'BRANCH') AS BIGINT) AS branch,
       CAST(count(*) FILTER (WHERE channel IS NULL OR channel NOT IN
            ('UPI', 'POS', 'ATM', 'NETBANKING', 'IMPS', 'CARD_ONLINE', 'BRANCH')) AS BIGINT) AS other_channel
FROM ok GROUP BY customer_id""")

ACCOUNT_DAILY_NET_FLOW = _with("""
SELECT account_id, posting_date,
       CAST(coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN amount END), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN amount END), 0) AS DECIMAL(28,2)) AS debits,
       CAST(coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN amount END), 0)
            - coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN amount END), 0) AS DECIMAL(29,2)) AS net_flow,
       CAST(count(*) AS BIGINT) AS txn_count
FROM ok WHERE posting_date IS NOT NULL GROUP BY account_id, posting_date""")

CURRENCY_EXPOSURE = _with("""
SELECT CAST(txn_ts AS DATE) AS posting_date, upper(trim(currency)) AS currency,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_count
FROM std WHERE status = 'SUCCESS' GROUP BY 1, 2""")

DEVICE_SHARED_ACCOUNTS = _with("""
SELECT device_id, CAST(count(DISTINCT account_id) AS BIGINT) AS account_count,
       CAST(count(*) AS BIGINT) AS txn_count, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM std WHERE device_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT account_id) >= 3""")

COUNTERPARTY_FAN_IN = _with("""
SELECT counterparty_account AS payee, CAST(count(DISTINCT account_id) AS BIGINT) AS payer_count,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM std WHERE status = 'SUCCESS' AND txn_type = 'DEBIT' AND account_id IS NOT NULL
  AND starts_with(counterparty_account, 'AC')
GROUP BY counterparty_account HAVING count(DISTINCT account_id) >= 10""")

CUSTOMER_ACTIVITY_SPAN = _with("""
SELECT customer_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts,
       CAST(count(DISTINCT posting_date) AS BIGINT) AS active_days,
       CAST(count(DISTINCT account_id) AS BIGINT) AS accounts_used, CAST(count(*) AS BIGINT) AS txn_count
FROM ok GROUP BY customer_id""")

PRODUCT_HOLDING_MIX = """
WITH c AS (SELECT DISTINCT customer_id FROM customers)
SELECT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.customer_id) AS has_account,
       EXISTS (SELECT 1 FROM loans l WHERE l.customer_id = c.customer_id AND l.status = 'ACTIVE') AS has_loan,
       EXISTS (SELECT 1 FROM cards k WHERE k.customer_id = c.customer_id AND k.status = 'ACTIVE') AS has_card,
       CAST(count(*) AS BIGINT) AS customers
FROM c GROUP BY 1, 2, 3"""

EXPIRED_ACTIVE_CARDS = """
SELECT card_id, customer_id, expiry_date,
       CAST((2026 * 12 + 3) - (CAST(substr(expiry_date, 1, 4) AS INTEGER) * 12
            + CAST(substr(expiry_date, 6, 2) AS INTEGER)) AS INTEGER) AS months_overdue
FROM cards WHERE status = 'ACTIVE' AND regexp_full_match(expiry_date, '\\d{4}-\\d{2}') AND expiry_date < '2026-03'"""

KEY_UNIQUENESS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS key_count,
       CAST(count(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS null_keys,
       CAST((SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys,
       count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) = count(*) AS is_unique
FROM {t}"""
    for t, k in [("txn_feed", "txn_id"), ("txn_updates", "txn_id"), ("accounts", "account_id"),
                 ("customers", "customer_id"), ("loans", "loan_id"), ("cards", "card_id"),
                 ("fraud_labels", "txn_id"), ("branches", "branch_code")])

FEED_QUALITY_PROFILE = r"""
SELECT source_file,
       TRY_CAST(NULLIF(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS ingest_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_txn_id,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(txn_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
            AND TRY_CAST(replace(txn_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)) AS BIGINT) AS bad_ts,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amount,
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
       CAST(count(*) FILTER (WHERE channel IS NULL OR channel <> upper(trim(channel))) AS BIGINT) AS dirty_channel,
       CAST(count(*) FILTER (WHERE merchant_category IS NULL OR trim(merchant_category) = '') AS BIGINT)
         AS blank_category,
       CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILED', 'PENDING', 'REVERSED'))
            AS BIGINT) AS noncanonical_status
FROM txn_feed GROUP BY source_file"""

LATE_ARRIVAL_PROFILE = _with("""
SELECT posting_date, CAST(ingest_date - posting_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS txn_count
FROM (SELECT ingest_date,
             CAST(CASE WHEN regexp_full_match(txn_ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
                       THEN TRY_CAST(replace(txn_ts, 'T', ' ') AS TIMESTAMP) END AS DATE) AS posting_date
      FROM dedup)
WHERE posting_date IS NOT NULL AND ingest_date IS NOT NULL GROUP BY 1, 2""")

ORPHAN_ACCOUNT_REPORT = _with("""
SELECT account_id, CAST(count(*) AS BIGINT) AS txn_count,
       min(CASE WHEN regexp_full_match(txn_ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
                THEN TRY_CAST(replace(txn_ts, 'T', ' ') AS TIMESTAMP) END) AS first_ts,
       max(CASE WHEN regexp_full_match(txn_ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
                THEN TRY_CAST(replace(txn_ts, 'T', ' ') AS TIMESTAMP) END) AS last_ts,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM dedup d WHERE account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = d.account_id)
GROUP BY account_id""")

LOAN_VINTAGE = """
WITH l AS (
  SELECT *, CASE WHEN status = 'CLOSED' THEN 'CLOSED' WHEN dpd = 0 THEN 'STANDARD'
                 WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1'
                 WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd > 90 THEN 'NPA' END AS asset_class,
         CASE WHEN regexp_full_match(disbursed_date, '\\d{4}-\\d{2}-\\d{2}') THEN substr(disbursed_date, 1, 7) END
           AS vintage
  FROM loans),
g AS (
  SELECT vintage, product, CAST(count(*) AS BIGINT) AS loans,
         CAST(count(*) FILTER (WHERE status = 'ACTIVE') AS BIGINT) AS active_loans,
         CAST(coalesce(sum(outstanding) FILTER (WHERE status = 'ACTIVE'), 0) AS DECIMAL(28,2)) AS outstanding,
         CAST(coalesce(sum(outstanding) FILTER (WHERE status = 'ACTIVE' AND asset_class = 'NPA'), 0)
              AS DECIMAL(28,2)) AS npa_outstanding
  FROM l GROUP BY vintage, product)
SELECT *, CAST(CASE WHEN outstanding = 0 THEN 0
                    ELSE round(npa_outstanding * 100 / outstanding, 2) END AS DECIMAL(38,2)) AS npa_pct
FROM g"""

DORMANT_ACCOUNTS = _with("""
SELECT a.account_id, a.customer_id, s.last_success_date
FROM (SELECT account_id, min(customer_id) AS customer_id FROM accounts
      WHERE status IS NULL OR status <> 'CLOSED' GROUP BY account_id) a
LEFT JOIN (SELECT account_id, max(posting_date) AS last_success_date,
                  count(*) FILTER (WHERE posting_date BETWEEN DATE '2026-03-15' AND DATE '2026-03-28') AS recent
           FROM ok GROUP BY account_id) s ON a.account_id = s.account_id
WHERE coalesce(s.recent, 0) = 0""")

SILVER_CORRECTIONS_MERGE = BUILD_SILVER_TRANSACTIONS

# Per-customer profile as CTEs appended to the silver ones (ends with `profile`).
_PROFILE_CTES = """
, acc AS (SELECT customer_id, count(account_id) AS num_accounts,
                 TRY_CAST(sum(CASE WHEN status <> 'CLOSED' THEN balance END) AS DECIMAL(18,2)) AS total_balance
          FROM accounts GROUP BY customer_id),
txs AS (SELECT customer_id, count(txn_id) AS txn_count,
               TRY_CAST(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS debit_amount,
               TRY_CAST(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS credit_amount
        FROM ok GROUP BY customer_id),
pch AS (SELECT customer_id, channel AS preferred_channel FROM (
          SELECT customer_id, channel,
                 row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel ASC NULLS FIRST) AS rn
          FROM (SELECT customer_id, channel, count(txn_id) AS n FROM ok GROUP BY customer_id, channel))
        WHERE rn = 1),
lns AS (SELECT customer_id, count(loan_id) AS active_loans,
               TRY_CAST(sum(outstanding) AS DECIMAL(18,2)) AS loan_outstanding,
               TRY_CAST(sum(emi) AS DECIMAL(18,2)) AS monthly_emi, max(dpd) AS max_dpd
        FROM loans WHERE status = 'ACTIVE' GROUP BY customer_id),
crd AS (SELECT customer_id, count(card_id) AS active_cards FROM cards WHERE status = 'ACTIVE' GROUP BY customer_id),
frd AS (SELECT customer_id, count(txn_id) AS fraud_txn_count FROM silver WHERE is_fraud GROUP BY customer_id),
base AS (
  SELECT c.customer_id, c.segment, c.risk_rating, c.kyc_status,
         CASE WHEN 2026 - c.dob_year BETWEEN 18 AND 24 THEN '18-24'
              WHEN 2026 - c.dob_year BETWEEN 25 AND 34 THEN '25-34'
              WHEN 2026 - c.dob_year BETWEEN 35 AND 44 THEN '35-44'
              WHEN 2026 - c.dob_year BETWEEN 45 AND 59 THEN '45-59' ELSE '60+' END AS age_band,
         CAST(coalesce(acc.num_accounts, 0) AS BIGINT) AS num_accounts,
         CAST(coalesce(acc.total_balance, 0) AS DECIMAL(18,2)) AS total_balance,
         CAST(coalesce(txs.txn_count, 0) AS BIGINT) AS txn_count,
         CAST(coalesce(txs.debit_amount, 0) AS DECIMAL(18,2)) AS debit_amount,
         CAST(coalesce(txs.credit_amount, 0) AS DECIMAL(18,2)) AS credit_amount,
         coalesce(pch.preferred_channel, 'NONE') AS preferred_channel,
         CAST(coalesce(lns.active_loans, 0) AS BIGINT) AS active_loans,
         CAST(coalesce(lns.loan_outstanding, 0) AS DECIMAL(18,2)) AS loan_outstanding,
         CAST(coalesce(lns.monthly_emi, 0) AS DECIMAL(18,2)) AS monthly_emi, lns.max_dpd,
         CAST(coalesce(crd.active_cards, 0) AS BIGINT) AS active_cards,
         CAST(coalesce(frd.fraud_txn_count, 0) AS BIGINT) AS fraud_txn_count
  FROM customers c
  LEFT JOIN acc ON c.customer_id = acc.customer_id LEFT JOIN txs ON c.customer_id = txs.customer_id
  LEFT JOIN pch ON c.customer_id = pch.customer_id LEFT JOIN lns ON c.customer_id = lns.customer_id
  LEFT JOIN crd ON c.customer_id = crd.customer_id LEFT JOIN frd ON c.customer_id = frd.customer_id),
profile AS (SELECT *,
       CASE WHEN num_accounts = 0 THEN 'NO_ACCOUNT'
            WHEN total_balance >= 1000000 OR segment = 'WEALTH' THEN 'PLATINUM'
            WHEN total_balance >= 200000 THEN 'GOLD' ELSE 'SILVER' END AS relationship_tier,
       coalesce(max_dpd > 90, false) OR fraud_txn_count > 0 OR kyc_status <> 'VERIFIED' AS attention_flag
FROM base)
"""

PUBLISH_CUSTOMER_PROFILE = _with(_PROFILE_CTES + "SELECT * FROM profile")

# Loan grid as CTEs (ends with `portfolio`).
_GRID_CTES = """
l AS (
  SELECT *, CASE WHEN status = 'CLOSED' THEN 'CLOSED' WHEN dpd = 0 THEN 'STANDARD'
                 WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1'
                 WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd > 90 THEN 'NPA' END AS asset_class
  FROM loans WHERE status = 'ACTIVE'),
grid AS (SELECT p.product, a.asset_class FROM (SELECT DISTINCT product FROM l) p, (SELECT DISTINCT asset_class FROM l) a),
cells AS (SELECT product, asset_class, count(loan_id) AS loan_count,
                 TRY_CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding FROM l GROUP BY product, asset_class),
tot AS (SELECT product, TRY_CAST(sum(outstanding) AS DECIMAL(18,2)) AS product_total,
               TRY_CAST(sum(outstanding) FILTER (WHERE asset_class = 'NPA') AS DECIMAL(18,2)) AS npa_total
        FROM l GROUP BY product),
portfolio AS (
  SELECT g.product, g.asset_class, CAST(coalesce(c.loan_count, 0) AS BIGINT) AS loan_count,
         CAST(coalesce(c.outstanding, 0) AS DECIMAL(18,2)) AS outstanding,
         CAST(CASE WHEN t.product_total IS NULL OR t.product_total = 0 THEN 0
                   ELSE round(coalesce(c.outstanding, 0) * 100 / t.product_total, 2) END AS DECIMAL(25,2)) AS share_pct,
         CAST(CASE WHEN t.product_total IS NULL OR t.product_total = 0 THEN 0
                   ELSE round(coalesce(t.npa_total, 0) * 100 / t.product_total, 2) END AS DECIMAL(25,2)) AS gnpa_pct
  FROM grid g
  LEFT JOIN cells c ON g.product = c.product AND g.asset_class = c.asset_class
  LEFT JOIN tot t ON g.product = t.product)
"""

PUBLISH_LOAN_PORTFOLIO = "WITH " + _GRID_CTES.strip() + "\nSELECT * FROM portfolio"

GNPA_BY_PRODUCT = "WITH " + _GRID_CTES.strip() + "\nSELECT DISTINCT product, gnpa_pct FROM portfolio"

CHANNEL_FRAUD_TOTALS = _with("""
, daily AS (SELECT posting_date, channel, count(txn_id) AS txn_count,
                   count(*) FILTER (WHERE is_fraud) AS fraud_count FROM ok GROUP BY posting_date, channel)
SELECT 'ALL' AS scope, CAST(sum(txn_count) AS BIGINT) AS txn_count, CAST(sum(fraud_count) AS BIGINT) AS fraud_count
FROM daily
UNION ALL
SELECT 'UPI', CAST(sum(txn_count) AS BIGINT), CAST(sum(fraud_count) AS BIGINT) FROM daily WHERE channel = 'UPI'
""".replace("\n, daily AS", ", daily AS", 1))

REGION_FRAUD_ROLLUP = _with("""
SELECT CAST(3 - grouping(b.region) - grouping(o.branch_code) - grouping(o.channel) AS INTEGER) AS level,
       b.region, o.branch_code, o.channel, CAST(count(o.txn_id) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE o.is_fraud) AS BIGINT) AS fraud_count,
       CAST(coalesce(sum(o.amount) FILTER (WHERE o.is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount,
       CASE WHEN count(o.txn_id) > 0 THEN
         CAST(round(CAST(count(*) FILTER (WHERE o.is_fraud) * 10000 AS DECIMAL(38,0))
                    / CAST(count(o.txn_id) AS DECIMAL(38,0)), 1) AS DOUBLE) END AS fraud_rate_bps
FROM ok o LEFT JOIN branches b ON o.branch_code = b.branch_code
GROUP BY ROLLUP (b.region, o.branch_code, o.channel)""")

CUSTOMER_CATEGORY_SPEND = _with("""
SELECT customer_id, merchant_category, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       CAST(CASE WHEN sum(sum(amount)) OVER (PARTITION BY customer_id) = 0 THEN 0
                 ELSE round(sum(amount) * 100 / sum(sum(amount)) OVER (PARTITION BY customer_id), 2) END
            AS DECIMAL(38,2)) AS share_pct
FROM ok WHERE txn_type = 'DEBIT' AND amount IS NOT NULL GROUP BY customer_id, merchant_category""")

ACCOUNT_RUNNING_BALANCE = _with("""
, flows AS (
  SELECT account_id, posting_date,
         coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN amount END), 0)
         - coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN amount END), 0) AS net_flow
  FROM ok WHERE posting_date IS NOT NULL GROUP BY account_id, posting_date),
opening AS (SELECT account_id, min(balance) AS opening_balance FROM accounts GROUP BY account_id)
SELECT f.account_id, f.posting_date, o.opening_balance,
       CAST(sum(f.net_flow) OVER (PARTITION BY f.account_id ORDER BY f.posting_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_flow,
       CAST(o.opening_balance + sum(f.net_flow) OVER (PARTITION BY f.account_id ORDER BY f.posting_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_balance
FROM flows f LEFT JOIN opening o ON f.account_id = o.account_id""".replace("\n, flows AS", ", flows AS", 1))

HOURLY_CHANNEL_LOAD = _with("""
, per_day AS (SELECT CAST(hour(txn_ts) AS INTEGER) AS hour_of_day, channel, posting_date, count(*) AS n
              FROM silver WHERE txn_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT hour_of_day, channel, CAST(sum(n) AS BIGINT) AS txn_count, CAST(count(*) AS BIGINT) AS days_active,
       CAST(max(n) AS BIGINT) AS peak_day_count, CAST(sum(n) AS DOUBLE) / count(*) AS avg_per_day
FROM per_day GROUP BY hour_of_day, channel""".replace("\n, per_day AS", ", per_day AS", 1))

TOP_CATEGORIES_PER_CHANNEL = _with("""
SELECT channel, CAST(rnk AS INTEGER) AS rank, merchant_category, spend, txn_count FROM (
  SELECT channel, merchant_category, CAST(sum(amount) AS DECIMAL(28,2)) AS spend, CAST(count(*) AS BIGINT) AS txn_count,
         row_number() OVER (PARTITION BY channel ORDER BY sum(amount) DESC NULLS LAST, merchant_category ASC) AS rnk
  FROM ok WHERE txn_type = 'DEBIT' GROUP BY channel, merchant_category)
WHERE rnk <= 5""")

FIRST_SEEN_DEVICE = _with("""
, r AS (SELECT account_id, device_id, txn_id, txn_ts, amount,
               row_number() OVER (PARTITION BY account_id, device_id ORDER BY txn_ts, txn_id NULLS FIRST, amount) AS rn_dev,
               first_value(device_id) OVER (PARTITION BY account_id ORDER BY txn_ts, txn_id NULLS FIRST, device_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_dev
        FROM std WHERE account_id IS NOT NULL AND device_id IS NOT NULL AND txn_ts IS NOT NULL)
SELECT account_id, device_id, txn_id, txn_ts, amount, device_id = first_dev AS is_first_device
FROM r WHERE rn_dev = 1""".replace("\n, r AS", ", r AS", 1))

DEVICE_SESSIONS = _with("""
, g AS (SELECT device_id, txn_ts, account_id,
               CASE WHEN lag(txn_ts) OVER (PARTITION BY device_id ORDER BY txn_ts) IS NULL
                      OR epoch_us(txn_ts) - epoch_us(lag(txn_ts) OVER (PARTITION BY device_id ORDER BY txn_ts)) > 1800000000
                    THEN 1 ELSE 0 END AS start
        FROM std WHERE device_id IS NOT NULL AND txn_ts IS NOT NULL),
n AS (SELECT *, sum(start) OVER (PARTITION BY device_id ORDER BY txn_ts, start DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT device_id, CAST(session_no AS INTEGER) AS session_no, min(txn_ts) AS start_ts, max(txn_ts) AS end_ts,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(count(DISTINCT account_id) AS BIGINT) AS account_count
FROM n GROUP BY device_id, session_no""".replace("\n, g AS", ", g AS", 1))

ACCOUNT_VELOCITY_BURSTS = _with("""
, r AS (SELECT account_id, txn_ts FROM std WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL),
w AS (SELECT a.account_id, a.txn_ts,
             (SELECT count(*) FROM r b WHERE b.account_id = a.account_id
                AND b.txn_ts BETWEEN a.txn_ts - INTERVAL 10 MINUTE AND a.txn_ts) AS wc
      FROM r a)
SELECT account_id, CAST(count(*) FILTER (WHERE wc >= 5) AS BIGINT) AS burst_rows,
       CAST(max(wc) AS BIGINT) AS max_window_count, min(txn_ts) FILTER (WHERE wc >= 5) AS first_burst_ts
FROM w GROUP BY account_id HAVING count(*) FILTER (WHERE wc >= 5) > 0""".replace("\n, r AS", ", r AS", 1))

FRAUD_REPORT_LAG = _with("""
, lab AS (SELECT txn_id, fraud_type, TRY_CAST(reported_date AS DATE) AS reported FROM fraud_labels
          WHERE is_fraud = 1 AND regexp_full_match(reported_date, '\\d{4}-\\d{2}-\\d{2}')
            AND TRY_CAST(reported_date AS DATE) IS NOT NULL),
pairs AS (SELECT l.fraud_type, CAST(l.reported - s.posting_date AS INTEGER) AS lag
          FROM lab l JOIN silver s ON l.txn_id = s.txn_id WHERE s.posting_date IS NOT NULL)
SELECT fraud_type, CAST(count(*) AS BIGINT) AS reports, min(lag) AS min_lag, max(lag) AS max_lag,
       avg(CAST(lag AS DOUBLE)) AS avg_lag, CAST(count(*) FILTER (WHERE lag <= 7) AS BIGINT) AS within_7_days
FROM pairs GROUP BY fraud_type""".replace("\n, lab AS", ", lab AS", 1))

LOAN_EMI_BURDEN = _with("""
, ls AS (SELECT customer_id, TRY_CAST(sum(emi) AS DECIMAL(18,2)) AS monthly_emi FROM loans
         WHERE status = 'ACTIVE' GROUP BY customer_id),
cr AS (SELECT customer_id, sum(amount) AS credits FROM ok WHERE txn_type = 'CREDIT' GROUP BY customer_id)
SELECT ls.customer_id, ls.monthly_emi, CAST(coalesce(cr.credits, 0) AS DECIMAL(28,2)) AS credits_28d,
       CASE WHEN coalesce(cr.credits, 0) <> 0
            THEN CAST(ls.monthly_emi AS DOUBLE) / CAST(cr.credits AS DOUBLE) * 100 END AS burden_pct,
       coalesce(CASE WHEN coalesce(cr.credits, 0) <> 0
                     THEN CAST(ls.monthly_emi AS DOUBLE) / CAST(cr.credits AS DOUBLE) * 100 END > 50, false) AS high_burden
FROM ls LEFT JOIN cr ON ls.customer_id = cr.customer_id
WHERE ls.monthly_emi > 0 AND ls.customer_id IS NOT NULL""".replace("\n, ls AS", ", ls AS", 1))

KYC_RISK_EXPOSURE = """
WITH u AS (SELECT DISTINCT customer_id, kyc_status, risk_rating FROM customers
           WHERE kyc_status IS NULL OR kyc_status <> 'VERIFIED'),
ls AS (SELECT customer_id, count(loan_id) AS active_loans, TRY_CAST(sum(outstanding) AS DECIMAL(18,2)) AS outstanding
       FROM loans WHERE status = 'ACTIVE' GROUP BY customer_id),
acc AS (SELECT customer_id, TRY_CAST(sum(CASE WHEN status <> 'CLOSED' THEN balance END) AS DECIMAL(18,2)) AS bal
        FROM accounts GROUP BY customer_id)
SELECT u.kyc_status, u.risk_rating, CAST(count(DISTINCT u.customer_id) AS BIGINT) AS customers,
       CAST(coalesce(sum(ls.active_loans), 0) AS BIGINT) AS active_loans,
       CAST(coalesce(sum(ls.outstanding), 0) AS DECIMAL(28,2)) AS loan_outstanding,
       CAST(coalesce(sum(acc.bal), 0) AS DECIMAL(28,2)) AS total_balance
FROM u LEFT JOIN ls ON u.customer_id = ls.customer_id LEFT JOIN acc ON u.customer_id = acc.customer_id
GROUP BY u.kyc_status, u.risk_rating"""

FRAUD_LABEL_COVERAGE = _with("""
SELECT 'DAY' AS scope, posting_date, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fraud_labels l WHERE l.txn_id = s.txn_id)) AS BIGINT)
         AS labelled_rows,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_rows
FROM silver s GROUP BY posting_date
UNION ALL
SELECT 'UNMATCHED', NULL, 0, CAST(count(*) AS BIGINT), 0 FROM fraud_labels l
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.txn_id = l.txn_id)""")

CONFLICTING_TXN_VERSIONS = _with("""
, ids AS (SELECT txn_id, count(*) AS deliveries,
                 count(DISTINCT (account_id, txn_ts, amount, currency, channel, merchant_category, txn_type,
                                 counterparty_account, status, device_id, city)) AS versions,
                 min(source_file) AS first_file, max(source_file) AS last_file,
                 max(amount) - min(amount) AS diff
          FROM feed WHERE txn_id IS NOT NULL GROUP BY txn_id)
SELECT i.txn_id, CAST(i.deliveries AS BIGINT) AS deliveries, CAST(i.versions AS BIGINT) AS versions,
       i.first_file, i.last_file, d.amount AS kept_amount, CAST(i.diff AS DECIMAL(19,2)) AS max_amount_diff
FROM ids i JOIN dedup d ON i.txn_id = d.txn_id WHERE i.versions >= 2""".replace("\n, ids AS", ", ids AS", 1))

SILVER_RECONCILIATION = _with("""
SELECT 'bronze_rows' AS metric, CAST((SELECT count(*) FROM txn_feed) AS BIGINT) AS value
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM txn_feed) - (SELECT count(*) FROM dedup)
UNION ALL SELECT 'corrections', (SELECT count(*) FROM txn_updates)
UNION ALL SELECT 'rows_after_corrections', (SELECT count(*) FROM corrected)
UNION ALL SELECT 'quarantine_negative_amount', (SELECT count(*) FROM checked WHERE bad_reason = 'NEGATIVE_AMOUNT')
UNION ALL SELECT 'quarantine_orphan_account', (SELECT count(*) FROM checked WHERE bad_reason = 'ORPHAN_ACCOUNT')
UNION ALL SELECT 'silver_rows', (SELECT count(*) FROM silver)
UNION ALL SELECT 'silver_success', (SELECT count(*) FROM ok)
UNION ALL SELECT 'silver_fraud', (SELECT count(*) FROM silver WHERE is_fraud)
UNION ALL SELECT 'silver_distinct_txn_id', (SELECT count(DISTINCT txn_id) FROM silver)""")

LAND_BRONZE_REFERENCE_FEEDS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("accounts", "customers", "loans", "cards", "fraud_labels", "branches"))

# The BI table's latest version is silver with each row's city.
_BI_CTES = _SILVER_CTES.replace(
    "c.channel, c.merchant_category, c.txn_type, c.status,",
    "c.channel, c.merchant_category, c.txn_type, c.status, c.city,")

BI_DAILY_CHANNEL_SPEND = "WITH " + _BI_CTES.strip() + """
SELECT CAST(txn_ts AS DATE) AS txn_date, channel, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(round(sum(amount), 2) AS DECIMAL(29,2)) AS total_amount
FROM ok GROUP BY 1, 2"""

BI_TOP_CITIES = "WITH " + _BI_CTES.strip() + """
SELECT city, CAST(count(*) AS BIGINT) AS txn_count, CAST(round(sum(amount), 2) AS DECIMAL(29,2)) AS total_amount,
       CAST(round(round(avg(amount), 6), 2) AS DECIMAL(19,2)) AS avg_amount
FROM ok GROUP BY city ORDER BY total_amount DESC NULLS LAST, city ASC NULLS FIRST LIMIT 10"""

MERCHANT_CATEGORY_FRAUD_RATES = _with("""
SELECT merchant_category, channel, CAST(count(txn_id) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS txn_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount,
       CASE WHEN count(txn_id) > 0 THEN
         CAST(round(CAST(count(*) FILTER (WHERE is_fraud) * 10000 AS DECIMAL(38,0))
                    / CAST(count(txn_id) AS DECIMAL(38,0)), 1) AS DOUBLE) END AS fraud_rate_bps
FROM ok GROUP BY merchant_category, channel""")

ATM_CASH_DEMAND = _with("""
SELECT branch_code, posting_date, CAST(dayofweek(posting_date) + 1 AS INTEGER) AS weekday,
       CAST(count(*) AS BIGINT) AS withdrawals, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS cash_out
FROM ok WHERE channel = 'ATM' AND txn_type = 'DEBIT' AND posting_date IS NOT NULL
GROUP BY branch_code, posting_date""")

SEGMENT_TIER_SUMMARY = _with(_PROFILE_CTES + """
SELECT segment, relationship_tier, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(total_balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(loan_outstanding) AS DECIMAL(28,2)) AS loan_outstanding,
       CAST(count(*) FILTER (WHERE attention_flag) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE attention_flag IS NULL) AS BIGINT) AS unknown_flag,
       avg(CAST(txn_count AS DOUBLE)) AS avg_txn_count
FROM profile GROUP BY segment, relationship_tier""")

AMOUNT_OUTLIERS = _with("""
, s AS (SELECT account_id, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean,
               stddev_pop(CAST(amount AS DOUBLE)) AS std
        FROM ok WHERE amount IS NOT NULL GROUP BY account_id)
SELECT o.txn_id, o.account_id, o.amount, (CAST(o.amount AS DOUBLE) - s.mean) / s.std AS z, o.is_fraud
FROM ok o JOIN s ON o.account_id = s.account_id
WHERE o.amount IS NOT NULL AND s.n >= 5 AND s.std > 0 AND (CAST(o.amount AS DOUBLE) - s.mean) / s.std > 3
""".replace("\n, s AS", ", s AS", 1))

LAYER_ROW_COUNTS = _with(_PROFILE_CTES + ",\n" + _GRID_CTES.strip() + """
SELECT 'bronze' AS layer, 'transactions' AS table_name, CAST((SELECT count(*) FROM txn_feed) AS BIGINT) AS row_count
UNION ALL SELECT 'bronze', 'txn_updates', (SELECT count(*) FROM txn_updates)
UNION ALL SELECT 'bronze', 'accounts', (SELECT count(*) FROM accounts)
UNION ALL SELECT 'bronze', 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'bronze', 'loans', (SELECT count(*) FROM loans)
UNION ALL SELECT 'bronze', 'cards', (SELECT count(*) FROM cards)
UNION ALL SELECT 'bronze', 'fraud_labels', (SELECT count(*) FROM fraud_labels)
UNION ALL SELECT 'bronze', 'branches', (SELECT count(*) FROM branches)
UNION ALL SELECT 'silver', 'transactions', (SELECT count(*) FROM silver)
UNION ALL SELECT 'silver', 'customers', (SELECT count(*) FROM customers)
UNION ALL SELECT 'silver', 'loans', (SELECT count(*) FROM loans)
UNION ALL SELECT 'quarantine', 'transactions', (SELECT count(*) FROM checked WHERE bad_reason IS NOT NULL)
UNION ALL SELECT 'gold', 'customer_profile', (SELECT count(*) FROM profile)
UNION ALL SELECT 'gold', 'loan_portfolio', (SELECT count(*) FROM portfolio)
UNION ALL SELECT 'gold', 'channel_fraud_daily', (SELECT count(*) FROM (SELECT DISTINCT posting_date, channel FROM ok))""")

VALUE_DISTRIBUTIONS = _with(_PROFILE_CTES + """
SELECT 'ingest_date' AS column_name, CAST(ingest_date AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS row_count
FROM feed GROUP BY 2
UNION ALL SELECT 'status', status, count(*) FROM silver GROUP BY 2
UNION ALL SELECT 'age_band', CASE WHEN 2026 - dob_year BETWEEN 18 AND 24 THEN '18-24'
              WHEN 2026 - dob_year BETWEEN 25 AND 34 THEN '25-34'
              WHEN 2026 - dob_year BETWEEN 35 AND 44 THEN '35-44'
              WHEN 2026 - dob_year BETWEEN 45 AND 59 THEN '45-59' ELSE '60+' END, count(*) FROM customers GROUP BY 2
UNION ALL SELECT 'asset_class', CASE WHEN status = 'CLOSED' THEN 'CLOSED' WHEN dpd = 0 THEN 'STANDARD'
              WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1'
              WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd > 90 THEN 'NPA' END, count(*) FROM loans GROUP BY 2
UNION ALL SELECT 'relationship_tier', relationship_tier, count(*) FROM profile GROUP BY 2
UNION ALL SELECT 'preferred_channel', preferred_channel, count(*) FROM profile GROUP BY 2
UNION ALL SELECT 'attention_flag', CAST(attention_flag AS VARCHAR), count(*) FROM profile GROUP BY 2""")

CSV_FEED_ROUNDTRIP = r"""
SELECT NULLIF(txn_id, '') AS txn_id, NULLIF(account_id, '') AS account_id, NULLIF(txn_ts, '') AS txn_ts, amount,
       NULLIF(currency, '') AS currency, NULLIF(channel, '') AS channel,
       NULLIF(merchant_category, '') AS merchant_category, NULLIF(txn_type, '') AS txn_type,
       NULLIF(counterparty_account, '') AS counterparty_account, NULLIF(status, '') AS status,
       NULLIF(device_id, '') AS device_id, NULLIF(city, '') AS city, source_file,
       TRY_CAST(NULLIF(regexp_extract(source_file, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS ingest_date
FROM txn_feed"""

_NO_CORRECTIONS = _SILVER_CTES.replace(
    "FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM txn_updates u WHERE u.txn_id = d.txn_id)\n  UNION ALL\n"
    "  SELECT txn_id, account_id, txn_ts, amount, currency, channel, merchant_category, txn_type,\n"
    "         counterparty_account, status, device_id, city, 'CORRECTION' FROM txn_updates",
    "FROM dedup d")

STREAM_DAILY_CHANNEL_SPEND = "WITH " + _NO_CORRECTIONS.strip() + """
SELECT CAST(txn_ts AS DATE) AS txn_date, channel, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM std WHERE txn_ts IS NOT NULL AND status = 'SUCCESS' GROUP BY 1, 2"""

STREAM_VELOCITY_ALERTS = "WITH " + _NO_CORRECTIONS.strip() + """
SELECT account_id, time_bucket(INTERVAL 10 MINUTE, txn_ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, txn_ts) + INTERVAL 10 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM std WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 5"""

_BI_FIRST = _NO_CORRECTIONS.replace(
    "c.channel, c.merchant_category, c.txn_type, c.status,",
    "c.channel, c.merchant_category, c.txn_type, c.status, c.city,")

SNAPSHOT_DIFF = ("WITH " + _BI_CTES.strip().replace("ok AS (SELECT * FROM silver WHERE status = 'SUCCESS')",
                                                     "v2 AS (SELECT * FROM silver)")
                 + ",\n" + _BI_FIRST.strip().replace("feed AS (", "feed1 AS (", 1)
                 .replace("FROM feed)", "FROM feed1)").replace("dedup AS (", "dedup1 AS (", 1)
                 .replace("FROM dedup d", "FROM dedup1 d").replace("corrected AS (", "corrected1 AS (", 1)
                 .replace("FROM corrected)", "FROM corrected1)").replace("std AS (", "std1 AS (", 1)
                 .replace("FROM std s", "FROM std1 s").replace("checked AS (", "checked1 AS (", 1)
                 .replace("FROM checked c", "FROM checked1 c").replace("silver AS (", "silver1 AS (", 1)
                 .replace("ok AS (SELECT * FROM silver WHERE status = 'SUCCESS')", "v1 AS (SELECT * FROM silver1)")
                 + """
SELECT 'ADDED' AS change, * FROM (SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount,
       channel, merchant_category, txn_type, status, is_fraud, fraud_type, record_source, city FROM v2
  EXCEPT ALL SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount,
       channel, merchant_category, txn_type, status, is_fraud, fraud_type, record_source, city FROM v1)
UNION ALL
SELECT 'REMOVED', * FROM (SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount,
       channel, merchant_category, txn_type, status, is_fraud, fraud_type, record_source, city FROM v1
  EXCEPT ALL SELECT txn_id, account_id, customer_id, branch_code, txn_ts, posting_date, amount,
       channel, merchant_category, txn_type, status, is_fraud, fraud_type, record_source, city FROM v2)""")

STREAM_DEDUP_TRANSACTIONS = DEDUP_TRANSACTIONS

STREAM_CHANNEL_FRAUD_DAILY = CHANNEL_FRAUD_DAILY.replace(
    "SELECT * FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM txn_updates u WHERE u.txn_id = d.txn_id)",
    "SELECT * FROM dedup d").replace(
    "FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM txn_updates u WHERE u.txn_id = d.txn_id)\n  UNION ALL\n"
    "  SELECT txn_id, account_id, txn_ts, amount, currency, channel, merchant_category, txn_type,\n"
    "         counterparty_account, status, device_id, city, 'CORRECTION' FROM txn_updates",
    "FROM dedup d")

STREAM_CORRECTIONS_UPSERT = BUILD_SILVER_TRANSACTIONS

# Name of the job -> statement.
ACCOUNT_BALANCE_DRIFT = _with("""
SELECT account_id, landed_balance, opening_balance, CAST(net_flow AS DECIMAL(38,2)) AS net_flow,
       CAST(opening_balance + net_flow AS DECIMAL(38,2)) AS implied_balance,
       CAST(landed_balance - (opening_balance + net_flow) AS DECIMAL(38,2)) AS drift
FROM (
  SELECT i.account_id, (SELECT min(balance) FROM accounts a WHERE a.account_id = i.account_id) AS landed_balance,
         b.opening_balance, coalesce(f.net_flow, 0) AS net_flow
  FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM opening_balances) i
  LEFT JOIN opening_balances b ON b.account_id = i.account_id
  LEFT JOIN (SELECT account_id, sum(CASE txn_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END) AS net_flow
             FROM ok GROUP BY account_id) f ON f.account_id = i.account_id)""")

LABEL_DELAY_BY_CHANNEL = _with("""
SELECT channel, amount_from, len(delays) AS frauds, delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(95 * len(delays) + 99) // 100] AS p95_delay, delays[-1] AS max_delay
FROM (
  SELECT channel, CASE WHEN amount >= 100000 THEN 100000 WHEN amount >= 10000 THEN 10000
                       WHEN amount >= 1000 THEN 1000 WHEN amount >= 0 THEN 0 END AS amount_from,
         list_sort(list(CAST(reported - posting_date AS INTEGER))) AS delays
  FROM (SELECT DISTINCT txn_id, posting_date, channel, amount FROM silver WHERE is_fraud AND posting_date IS NOT NULL) s
  JOIN (SELECT txn_id, min(TRY_CAST(reported_date AS DATE)) AS reported FROM fraud_labels
        WHERE is_fraud = 1 AND regexp_full_match(reported_date, '\\d{4}-\\d{2}-\\d{2}') GROUP BY txn_id) r USING (txn_id)
  WHERE reported IS NOT NULL GROUP BY ALL)""")

RAPID_PASS_THROUGH = _with("""
, moves AS (SELECT account_id, txn_ts, txn_type, amount FROM std
            WHERE status = 'SUCCESS' AND account_id IS NOT NULL AND txn_ts IS NOT NULL AND amount > 0 AND txn_type IN ('CREDIT', 'DEBIT')),
windows AS (
  SELECT c.account_id, c.n, any_value(c.txn_ts) AS txn_ts, sum(CASE WHEN m.txn_type = 'CREDIT' THEN m.amount ELSE 0 END) AS money_in,
         sum(CASE WHEN m.txn_type = 'DEBIT' THEN m.amount ELSE 0 END) AS money_out
  FROM (SELECT *, row_number() OVER () AS n FROM moves WHERE txn_type = 'CREDIT') c
  JOIN moves m ON m.account_id = c.account_id AND m.txn_ts BETWEEN c.txn_ts AND c.txn_ts + INTERVAL 24 HOUR
  GROUP BY c.account_id, c.n)
SELECT account_id, count(*) AS windows, min(txn_ts) AS first_window_ts, max(money_in) AS max_money_in FROM windows
WHERE money_in >= 10000 AND money_out * 10 BETWEEN money_in * 9 AND money_in * 11 GROUP BY account_id""")

# All money in whole hundredths.
LOAN_CASHFLOW_FORECAST = """
WITH RECURSIVE l AS (
  SELECT loan_id, product, CAST(interest_rate * 100 AS HUGEINT) AS rate, CAST(emi * 100 AS HUGEINT) AS emi, CAST(outstanding * 100 AS HUGEINT) AS balance
  FROM loans WHERE status = 'ACTIVE' AND outstanding > 0 AND emi > 0 AND interest_rate BETWEEN 0 AND 100),
paid AS (
  SELECT loan_id, product, rate, emi, 0 AS month_no, CAST(0 AS HUGEINT) AS interest, CAST(0 AS HUGEINT) AS payment, balance FROM l
  UNION ALL
  SELECT loan_id, product, rate, emi, month_no + 1, i, least(emi, balance + i), balance + i - least(emi, balance + i)
  FROM (SELECT *, (balance * rate * 2 + 120000) // 240000 AS i FROM paid) WHERE balance > 0 AND month_no < 12)
SELECT product, month_no, count(*) AS paying_loans, CAST(sum(payment) AS DECIMAL(36,0)) * 0.01 AS payment,
       CAST(sum(interest) AS DECIMAL(36,0)) * 0.01 AS interest, CAST(sum(payment - interest) AS DECIMAL(36,0)) * 0.01 AS principal,
       CAST(sum(balance) AS DECIMAL(36,0)) * 0.01 AS closing_balance
FROM paid WHERE month_no > 0 GROUP BY product, month_no"""

FRAUD_TRAINING_FEATURES = _with("""
, txns AS MATERIALIZED (
  SELECT row_number() OVER () AS n, * FROM std WHERE txn_id IS NOT NULL AND account_id IS NOT NULL AND txn_ts IS NOT NULL),
history AS (
  SELECT t.n, count(*) FILTER (WHERE h.txn_ts >= t.txn_ts - INTERVAL 1 HOUR) AS txns_1h,
         count(*) FILTER (WHERE h.txn_ts >= t.txn_ts - INTERVAL 24 HOUR) AS txns_24h,
         sum(h.amount) FILTER (WHERE h.txn_ts >= t.txn_ts - INTERVAL 24 HOUR) AS amount_24h, max(h.txn_ts) AS last_ts,
         count(*) FILTER (WHERE h.device_id = t.device_id) AS device_uses,
         count(*) FILTER (WHERE h.counterparty_account = t.counterparty_account) AS counterparty_uses
  FROM txns t JOIN txns h ON h.account_id = t.account_id AND h.txn_ts < t.txn_ts GROUP BY t.n)
SELECT txn_id, account_id, txn_ts, CAST(txn_ts AS DATE) AS posting_date, amount, coalesce(txns_1h, 0) AS txns_1h,
       coalesce(txns_24h, 0) AS txns_24h, coalesce(amount_24h, 0) AS amount_24h,
       (epoch_us(txn_ts) - epoch_us(last_ts)) / 1000000 AS seconds_since_last,
       CASE WHEN device_id IS NOT NULL THEN coalesce(device_uses, 0) = 0 END AS new_device,
       CASE WHEN counterparty_account IS NOT NULL THEN coalesce(counterparty_uses, 0) = 0 END AS new_counterparty,
       CASE WHEN EXISTS (SELECT 1 FROM fraud_labels l WHERE l.txn_id = txns.txn_id AND l.is_fraud = 1) THEN true
            WHEN EXISTS (SELECT 1 FROM fraud_labels l WHERE l.txn_id = txns.txn_id AND l.is_fraud = 0) THEN false END AS label
FROM txns LEFT JOIN history USING (n)""")

BY_QUERY = {
    "fraud_training_features": FRAUD_TRAINING_FEATURES,
    "account_balance_drift": ACCOUNT_BALANCE_DRIFT,
    "label_delay_by_channel": LABEL_DELAY_BY_CHANNEL,
    "rapid_pass_through": RAPID_PASS_THROUGH,
    "loan_cashflow_forecast": LOAN_CASHFLOW_FORECAST,
    "dedup_transactions": DEDUP_TRANSACTIONS,
    "apply_corrections": APPLY_CORRECTIONS,
    "standardize_transactions": STANDARDIZE_TRANSACTIONS,
    "quarantine_transactions": QUARANTINE_TRANSACTIONS,
    "build_silver_transactions": BUILD_SILVER_TRANSACTIONS,
    "build_silver_customers": BUILD_SILVER_CUSTOMERS,
    "build_silver_loans": BUILD_SILVER_LOANS,
    "account_summary": ACCOUNT_SUMMARY,
    "transaction_summary": TRANSACTION_SUMMARY,
    "preferred_channel": PREFERRED_CHANNEL,
    "loan_summary": LOAN_SUMMARY,
    "card_summary": CARD_SUMMARY,
    "fraud_summary": FRAUD_SUMMARY,
    "publish_channel_fraud_daily": CHANNEL_FRAUD_DAILY,
    "branch_daily_volume": BRANCH_DAILY_VOLUME,
    "daily_spend_cube": DAILY_SPEND_CUBE,
    "customer_channel_pivot": CUSTOMER_CHANNEL_PIVOT,
    "account_daily_net_flow": ACCOUNT_DAILY_NET_FLOW,
    "currency_exposure": CURRENCY_EXPOSURE,
    "device_shared_accounts": DEVICE_SHARED_ACCOUNTS,
    "counterparty_fan_in": COUNTERPARTY_FAN_IN,
    "customer_activity_span": CUSTOMER_ACTIVITY_SPAN,
    "product_holding_mix": PRODUCT_HOLDING_MIX,
    "expired_active_cards": EXPIRED_ACTIVE_CARDS,
    "key_uniqueness": KEY_UNIQUENESS,
    "feed_quality_profile": FEED_QUALITY_PROFILE,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "orphan_account_report": ORPHAN_ACCOUNT_REPORT,
    "loan_vintage": LOAN_VINTAGE,
    "dormant_accounts": DORMANT_ACCOUNTS,
    "silver_corrections_merge": SILVER_CORRECTIONS_MERGE,
    "publish_customer_profile": PUBLISH_CUSTOMER_PROFILE,
    "publish_loan_portfolio": PUBLISH_LOAN_PORTFOLIO,
    "gnpa_by_product": GNPA_BY_PRODUCT,
    "channel_fraud_totals": CHANNEL_FRAUD_TOTALS,
    "region_fraud_rollup": REGION_FRAUD_ROLLUP,
    "customer_category_spend": CUSTOMER_CATEGORY_SPEND,
    "account_running_balance": ACCOUNT_RUNNING_BALANCE,
    "hourly_channel_load": HOURLY_CHANNEL_LOAD,
    "top_categories_per_channel": TOP_CATEGORIES_PER_CHANNEL,
    "first_seen_device": FIRST_SEEN_DEVICE,
    "device_sessions": DEVICE_SESSIONS,
    "account_velocity_bursts": ACCOUNT_VELOCITY_BURSTS,
    "fraud_report_lag": FRAUD_REPORT_LAG,
    "loan_emi_burden": LOAN_EMI_BURDEN,
    "kyc_risk_exposure": KYC_RISK_EXPOSURE,
    "fraud_label_coverage": FRAUD_LABEL_COVERAGE,
    "conflicting_txn_versions": CONFLICTING_TXN_VERSIONS,
    "silver_reconciliation": SILVER_RECONCILIATION,
    "land_bronze_reference_feeds": LAND_BRONZE_REFERENCE_FEEDS,
    "merchant_category_fraud_rates": MERCHANT_CATEGORY_FRAUD_RATES,
    "atm_cash_demand": ATM_CASH_DEMAND,
    "segment_tier_summary": SEGMENT_TIER_SUMMARY,
    "amount_outliers": AMOUNT_OUTLIERS,
    "layer_row_counts": LAYER_ROW_COUNTS,
    "value_distributions": VALUE_DISTRIBUTIONS,
    "csv_feed_roundtrip": CSV_FEED_ROUNDTRIP,
    "nightly_batch_run": LAYER_ROW_COUNTS,
}
