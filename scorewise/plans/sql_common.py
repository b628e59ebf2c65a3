"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, in plain SQL over the input tables registered as
views, what a job returns.  The tests run it on DuckDB and compare.
"""

# Parsed UTC instant of the transaction time text, NULL when missing or invalid.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(TransactionStartTime, "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})') "
    "THEN try_cast(TransactionStartTime AS TIMESTAMPTZ) END"
)

# Amount with NaN read as NULL.
AMOUNT_SQL = "CASE WHEN NOT isnan(Amount) THEN Amount END"
