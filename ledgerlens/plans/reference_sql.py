"""SQL building blocks for the reference SQL that tests run on DuckDB.

The stored tables are registered as views named ``payments``,
``model_scores`` and ``training_history``. Each job's reference SQL starts
with the current-payments definition below, so it computes its answer from
the raw tables, independently of the Spark code.
"""

CURRENT_PAYMENTS_CTE = """
current_payments AS (
  SELECT * EXCLUDE (version_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) AS version_rank
    FROM payments)
  WHERE version_rank = 1 AND Date IS NOT NULL AND Sender_account IS NOT NULL
    AND Receiver_account IS NOT NULL AND Amount IS NOT NULL
)"""

# Chronological split by offsets from the last payment date (70 and 35 days).
SPLIT_CTE = """
last_day AS (SELECT max(Date) AS m FROM current_payments),
splits AS (
  SELECT c.txn_id,
         CASE WHEN c.Date >= l.m - 35 THEN 'test'
              WHEN c.Date >= l.m - 70 THEN 'validation'
              ELSE 'train' END AS split
  FROM current_payments c, last_day l
)"""

# A valid clock time after trimming spaces and tabs.
VALID_TIME_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(Time, '^[ \\t]+|[ \\t]+$', '', 'g'), "
    "'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') "
    "THEN regexp_replace(Time, '^[ \\t]+|[ \\t]+$', '', 'g') END")


def with_current(*ctes: str) -> str:
    """``WITH`` clause holding current payments and the given extra CTEs."""
    return "WITH " + ",\n".join([CURRENT_PAYMENTS_CTE, *ctes]) + "\n"
