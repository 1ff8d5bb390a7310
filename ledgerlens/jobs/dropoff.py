"""Drop-off jobs: heavy customers of one merchant who went quiet.

Default settings: merchant ``QUILLMARK BURRITO``, good period 2023-01-01 to
2023-06-14, bad period 2023-06-15 to 2023-09-30, thresholds of at least 5
transactions over both periods, a bad/good transaction ratio below 0.1 and a
bad/good week ratio of at most 0.33.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import merchant_key
from ledgerlens.operators.filters import include_exclude
from ledgerlens.operators.periods import Period, envelope
from ledgerlens.plans import dropoff as plan
from ledgerlens.plans.monitoring import tagged_rows
from ledgerlens.plans.rules import load_rules
from ledgerlens.sources.storage import cut_lineage, overwrite_table, workspace
from ledgerlens.sources.tables import read_table

log = logging.getLogger(__name__)

MERCHANT = "QUILLMARK BURRITO"
GOOD = Period(dt.date(2023, 1, 1), dt.date(2023, 6, 14))
BAD = Period(dt.date(2023, 6, 15), dt.date(2023, 9, 30))
THRESHOLDS = plan.Thresholds(min_txns=5, max_txn_ratio=0.1, max_week_ratio=0.33)

# A merchant that the upstream tagger never tags, and the description rule
# used for it instead.
FALLBACK_MERCHANT = "OTTERLY TACOS"
FALLBACK_INCLUDE = "OTTERLY"
FALLBACK_EXCLUDE = "^RECURRING "

# How bank entries name the default merchant, and names that only look like it.
BANK_INCLUDE = "QUILLMARK|QUILL MARK"
BANK_EXCLUDE = "QUILLMARKET|EL QUILL"

SCOPED_INSTITUTIONS = ("2", "5")
FIRST_QUARTER = dt.date(2018, 1, 1)
LAST_QUARTER = dt.date(2024, 7, 1)
HISTORY = Period(dt.date(2018, 1, 1), dt.date(2024, 12, 31))


def _slug(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def _card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns")


def merchant_transactions(
    spark: SparkSession, tables_dir: str, merchant: str = MERCHANT, good: Period = GOOD, bad: Period = BAD
) -> DataFrame:
    """A merchant's tagged card rows within the span of the good and bad periods."""
    return plan.merchant_rows(_card(spark, tables_dir), merchant, good, bad)


def merchant_transactions_fallback(
    spark: SparkSession,
    tables_dir: str,
    merchant: str = FALLBACK_MERCHANT,
    include: str = FALLBACK_INCLUDE,
    exclude: str = FALLBACK_EXCLUDE,
    good: Period = GOOD,
    bad: Period = BAD,
) -> DataFrame:
    """A merchant's rows by tag, or by a description rule when the tag finds none.

    When the rule is used, its capture is saved (replacing any prior one).
    """
    target = workspace(spark, tables_dir, "dropoff", f"fallback_capture_{_slug(merchant)}")
    return plan.merchant_transactions(
        _card(spark, tables_dir),
        merchant,
        good,
        bad,
        fallback_rule=include_exclude(include, exclude),
        capture_target=target,
    )


def period_activity(
    spark: SparkSession, tables_dir: str, merchant: str = MERCHANT, good: Period = GOOD, bad: Period = BAD
) -> DataFrame:
    """Per customer and panel activity in both periods for one merchant, before thresholds."""
    rows = plan.merchant_rows(_card(spark, tables_dir), merchant, good, bad)
    return plan.period_activity(rows, good, bad)


def scoped_period_activity(
    spark: SparkSession,
    tables_dir: str,
    merchant: str = MERCHANT,
    institutions: tuple[str, ...] = SCOPED_INSTITUTIONS,
    good: Period = GOOD,
    bad: Period = BAD,
) -> DataFrame:
    """Period activity limited to chosen institutions and positive amounts."""
    rows = plan.merchant_rows(
        _card(spark, tables_dir), merchant, good, bad, institutions=institutions, scope=F.col("amount") > 0
    )
    return plan.period_activity(rows, good, bad)


def period_labels(
    spark: SparkSession, tables_dir: str, merchant: str = MERCHANT, good: Period = GOOD, bad: Period = BAD
) -> DataFrame:
    """Each merchant row labelled with its period and Monday week; rows in neither dropped."""
    rows = plan.merchant_rows(_card(spark, tables_dir), merchant, good, bad)
    return plan.label_activity_rows(rows, good, bad).select(
        "txn_id", "user_id", "panel_id", "txn_date", "amount", "period_type", "week_start"
    )


def dropoff_power_users(
    spark: SparkSession,
    tables_dir: str,
    merchant: str = MERCHANT,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
    fallback_include: str | None = None,
    fallback_exclude: str | None = None,
) -> DataFrame:
    """Heavy customers of a merchant whose activity fell off.

    Saves the per-customer activity before thresholds (replacing any prior
    table), falls back to a description rule if the tag finds no rows (the
    rule defaults to the merchant name itself) and logs the cohort's size.
    """
    folder = workspace(spark, tables_dir, "dropoff")
    rule = include_exclude(fallback_include or re.escape(merchant.upper()), fallback_exclude)
    rows = plan.merchant_transactions(
        _card(spark, tables_dir),
        merchant,
        good,
        bad,
        fallback_rule=rule,
        capture_target=f"{folder}/fallback_capture_{_slug(merchant)}",
    )
    return _save_activity(plan.period_activity(rows, good, bad), thresholds, f"{folder}/activity_{_slug(merchant)}")


def _save_activity(activity: DataFrame, thresholds: plan.Thresholds, target: str) -> DataFrame:
    """Save the activity before thresholds, log the cohort's size, and return the cohort.

    The size is counted while the table is written.
    """
    cohort = Observation("cohort")
    saved = overwrite_table(activity.observe(cohort, F.count_if(thresholds.condition()).alias("rows")), target)
    log.info("drop-off cohort: %d rows of %s", cohort.get["rows"], target)
    return plan.dropoff_users(saved, thresholds)


def dropoff_destinations(
    spark: SparkSession,
    tables_dir: str,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Where the lost heavy customers of every merchant spend, before and after the drop.

    The spending of all members by merchant is saved and read back, since both the
    cohorts and their purchases elsewhere come from it.
    """
    rows = tagged_rows(_card(spark, tables_dir)).where(envelope(good, bad).contains("txn_date"))
    target = workspace(spark, tables_dir, "dropoff", "merchant_spending")
    return plan.dropoff_destinations(overwrite_table(plan.merchant_spending(rows, good, bad), target), thresholds)


def dropoff_causes(
    spark: SparkSession,
    tables_dir: str,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Why the heavy customers of every merchant with rules were lost, one row per member and panel."""
    rules: dict[str, list[str]] = {}
    for rule in load_rules(read_table(spark, tables_dir, "tag_rules").withColumn("merchant", merchant_key("merchant"))):
        rules.setdefault(rule.merchant, []).extend([rule.predicate] if rule.role == "wide" else [])
    return plan.dropoff_causes(_card(spark, tables_dir), rules, good, bad, thresholds)


def dropoff_periods(
    spark: SparkSession, tables_dir: str, first: dt.date = HISTORY.start, last: dt.date = HISTORY.end
) -> DataFrame:
    """The periods around every merchant's steepest fall, with each panel's transactions."""
    panel_days = (
        tagged_rows(_card(spark, tables_dir))
        .where(Period(first, last).contains("txn_date"))
        .groupBy("merchant", "panel_id", "txn_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return plan.dropoff_periods(cut_lineage(panel_days), first, last)


def bank_dropoff_power_users(
    spark: SparkSession,
    tables_dir: str,
    include: str = BANK_INCLUDE,
    exclude: str | None = BANK_EXCLUDE,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Bank accounts of heavy customers of a merchant whose purchases there fell off.

    Reads both bank deliveries; entries loaded again count once, and spellings of a
    customer id are one customer.  The merchant is found by its description.  Saves
    the activity per account before thresholds and logs the cohort's size.
    """
    entries = [
        read_table(spark, tables_dir, name)
        .filter(include_exclude(include, exclude))
        .filter(F.col("txn_date").between(F.lit(min(good.start, bad.start)), F.lit(max(good.end, bad.end))))
        .dropDuplicates(["entry_id"])
        for name in ("bank_txns", "bank_purchases")
    ]
    rows = entries[0].unionByName(entries[1]).withColumn("customer", F.lower("customer"))
    folder, name = workspace(spark, tables_dir, "dropoff"), _slug(include)
    activity = plan.period_activity(rows, good, bad, user_col="customer", extra_keys=["account_id"])
    return _save_activity(activity, thresholds, f"{folder}/bank_activity_{name}")


def quarter_sweep_all_merchants(
    spark: SparkSession,
    tables_dir: str,
    first_quarter: dt.date = FIRST_QUARTER,
    last_quarter: dt.date = LAST_QUARTER,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Cohort size of every tagged merchant for every pair of consecutive quarters."""
    return plan.quarter_sweep_by_merchant(_card(spark, tables_dir), first_quarter, last_quarter, thresholds)


def dropoff_cohort_size(
    spark: SparkSession,
    tables_dir: str,
    merchant: str = MERCHANT,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Number of (customer, panel) pairs in a merchant's drop-off cohort, as one row."""
    rows = plan.merchant_rows(_card(spark, tables_dir), merchant, good, bad)
    return plan.cohort_size(plan.dropoff_users(plan.period_activity(rows, good, bad), thresholds))


def period_activity_all_merchants(
    spark: SparkSession, tables_dir: str, good: Period = GOOD, bad: Period = BAD
) -> DataFrame:
    """Good and bad period activity for every tagged merchant, saved for later cohorts."""
    activity = plan.merchant_activity_all(_card(spark, tables_dir), good, bad)
    return overwrite_table(activity, workspace(spark, tables_dir, "dropoff", "activity_all_merchants"))


def dropoff_all_merchants(
    spark: SparkSession,
    tables_dir: str,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Drop-off cohort size of every tagged merchant, 0 where nobody is kept."""
    activity = plan.merchant_activity_all(_card(spark, tables_dir), good, bad)
    return plan.dropoff_by_group(activity, "merchant", thresholds)


def dropoff_quarter_sweep(
    spark: SparkSession,
    tables_dir: str,
    merchant: str = MERCHANT,
    first_quarter: dt.date = FIRST_QUARTER,
    last_quarter: dt.date = LAST_QUARTER,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """Cohort size of one merchant for every pair of consecutive quarters."""
    from ledgerlens.operators.filters import filter_merchant

    rows = filter_merchant(_card(spark, tables_dir), merchant)
    return plan.quarter_sweep(rows, first_quarter, last_quarter, thresholds)


def dropoff_cohort_histories(
    spark: SparkSession,
    tables_dir: str,
    merchant: str = MERCHANT,
    good: Period = GOOD,
    bad: Period = BAD,
    thresholds: plan.Thresholds = THRESHOLDS,
) -> DataFrame:
    """All card rows of every cohort member since the good period began."""
    cohort = dropoff_power_users(spark, tables_dir, merchant, good, bad, thresholds)
    return plan.cohort_histories(_card(spark, tables_dir), cohort.select("user_id"), good.start)


# DuckDB statements of the same results, over views named like the tables.

_MERCHANT_ROWS = """
    SELECT * FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)
    WHERE upper(primary_merchant) = 'QUILLMARK BURRITO'
      AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'
"""

_LABELLED = f"""
    SELECT *, CASE WHEN txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-14' THEN 'GOOD_PERIOD'
                   WHEN txn_date BETWEEN DATE '2023-06-15' AND DATE '2023-09-30' THEN 'BAD_PERIOD' END AS period_type,
              CAST(date_trunc('week', txn_date) AS DATE) AS week_start
    FROM ({_MERCHANT_ROWS}) m
"""

_ACTIVITY = f"""
    SELECT user_id, panel_id,
      count(*) FILTER (WHERE period_type = 'GOOD_PERIOD') AS txns_good,
      count(*) FILTER (WHERE period_type = 'BAD_PERIOD') AS txns_bad,
      count(DISTINCT week_start) FILTER (WHERE period_type = 'GOOD_PERIOD') AS weeks_good,
      count(DISTINCT week_start) FILTER (WHERE period_type = 'BAD_PERIOD') AS weeks_bad,
      CAST(sum(amount) FILTER (WHERE period_type = 'GOOD_PERIOD') AS DOUBLE)
        / nullif(count(amount) FILTER (WHERE period_type = 'GOOD_PERIOD'), 0) AS dpt_good,
      CAST(sum(amount) FILTER (WHERE period_type = 'BAD_PERIOD') AS DOUBLE)
        / nullif(count(amount) FILTER (WHERE period_type = 'BAD_PERIOD'), 0) AS dpt_bad
    FROM ({_LABELLED}) l
    WHERE period_type IS NOT NULL
    GROUP BY user_id, panel_id
"""

_THRESHOLD = """
    txns_good + txns_bad >= 5
    AND txns_bad / nullif(txns_good, 0) < CAST(0.1 AS DOUBLE)
    AND weeks_bad / nullif(weeks_good, 0) <= CAST(0.33 AS DOUBLE)
"""

MERCHANT_TRANSACTIONS_SQL = _MERCHANT_ROWS

MERCHANT_TRANSACTIONS_FALLBACK_SQL = """
    WITH tagged AS (
      SELECT * FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)
      WHERE upper(primary_merchant) = 'OTTERLY TACOS'
        AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'),
    fallback AS (
      SELECT * FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns)
      WHERE regexp_matches(description, 'OTTERLY') AND NOT regexp_matches(description, '^RECURRING ')
        AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30')
    SELECT * FROM tagged
    UNION ALL
    SELECT * FROM fallback WHERE NOT EXISTS (SELECT 1 FROM tagged)
"""

PERIOD_ACTIVITY_SQL = _ACTIVITY

PERIOD_LABELS_SQL = f"""
    SELECT txn_id, user_id, panel_id, txn_date, amount, period_type, week_start
    FROM ({_LABELLED}) l WHERE period_type IS NOT NULL
"""

DROPOFF_POWER_USERS_SQL = f"SELECT * FROM ({_ACTIVITY}) a WHERE {_THRESHOLD}"

DROPOFF_COHORT_SIZE_SQL = f"SELECT count(*) AS users FROM ({_ACTIVITY}) a WHERE {_THRESHOLD}"

SCOPED_PERIOD_ACTIVITY_SQL = _ACTIVITY.replace(
    f"FROM ({_LABELLED}) l",
    "FROM ("
    + _LABELLED.replace(
        "AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'",
        "AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'"
        " AND institution_code IN ('2', '5') AND amount > 0",
    )
    + ") l",
)

_ALL_ACTIVITY = """
    WITH l AS (
      SELECT upper(primary_merchant) AS merchant, user_id, panel_id, amount,
        CASE WHEN txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-14' THEN 'GOOD_PERIOD'
             WHEN txn_date BETWEEN DATE '2023-06-15' AND DATE '2023-09-30' THEN 'BAD_PERIOD' END AS period_type,
        CAST(date_trunc('week', txn_date) AS DATE) AS week_start
      FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns) WHERE primary_merchant IS NOT NULL)
    SELECT merchant, user_id, panel_id,
      count(*) FILTER (WHERE period_type = 'GOOD_PERIOD') AS txns_good,
      count(*) FILTER (WHERE period_type = 'BAD_PERIOD') AS txns_bad,
      count(DISTINCT week_start) FILTER (WHERE period_type = 'GOOD_PERIOD') AS weeks_good,
      count(DISTINCT week_start) FILTER (WHERE period_type = 'BAD_PERIOD') AS weeks_bad,
      CAST(sum(amount) FILTER (WHERE period_type = 'GOOD_PERIOD') AS DOUBLE)
        / nullif(count(amount) FILTER (WHERE period_type = 'GOOD_PERIOD'), 0) AS dpt_good,
      CAST(sum(amount) FILTER (WHERE period_type = 'BAD_PERIOD') AS DOUBLE)
        / nullif(count(amount) FILTER (WHERE period_type = 'BAD_PERIOD'), 0) AS dpt_bad
    FROM l WHERE period_type IS NOT NULL
    GROUP BY merchant, user_id, panel_id
"""

PERIOD_ACTIVITY_ALL_MERCHANTS_SQL = _ALL_ACTIVITY

DROPOFF_ALL_MERCHANTS_SQL = f"""
    SELECT merchant, count(*) FILTER (WHERE {_THRESHOLD}) AS users
    FROM ({_ALL_ACTIVITY}) a GROUP BY merchant
"""

DROPOFF_QUARTER_SWEEP_SQL = f"""
    WITH q AS (
      SELECT CAST(g AS DATE) AS good_start
      FROM generate_series(DATE '2018-01-01', DATE '2024-07-01', INTERVAL 3 MONTH) t(g)),
    m AS (SELECT * FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns) WHERE upper(primary_merchant) = 'QUILLMARK BURRITO'),
    l AS (
      SELECT q.good_start, m.user_id, m.panel_id, m.amount,
        CASE WHEN m.txn_date < CAST(q.good_start + INTERVAL 3 MONTH AS DATE) THEN 'GOOD_PERIOD' ELSE 'BAD_PERIOD' END AS period_type,
        CAST(date_trunc('week', m.txn_date) AS DATE) AS week_start
      FROM q JOIN m ON m.txn_date >= q.good_start AND m.txn_date < CAST(q.good_start + INTERVAL 6 MONTH AS DATE)),
    a AS (
      SELECT good_start, user_id, panel_id,
        count(*) FILTER (WHERE period_type = 'GOOD_PERIOD') AS txns_good,
        count(*) FILTER (WHERE period_type = 'BAD_PERIOD') AS txns_bad,
        count(DISTINCT week_start) FILTER (WHERE period_type = 'GOOD_PERIOD') AS weeks_good,
        count(DISTINCT week_start) FILTER (WHERE period_type = 'BAD_PERIOD') AS weeks_bad
      FROM l GROUP BY good_start, user_id, panel_id)
    SELECT q.good_start, CAST(coalesce(k.users, 0) AS BIGINT) AS users
    FROM q LEFT JOIN (
      SELECT good_start, count(*) AS users FROM a WHERE {_THRESHOLD} GROUP BY good_start) k
    ON q.good_start = k.good_start
"""

QUARTER_SWEEP_ALL_MERCHANTS_SQL = f"""
    WITH q AS (
      SELECT CAST(g AS DATE) AS good_start
      FROM generate_series(DATE '2018-01-01', DATE '2024-07-01', INTERVAL 3 MONTH) t(g)),
    m AS (
      SELECT upper(primary_merchant) AS merchant, user_id, panel_id, txn_date FROM card_txns
      WHERE primary_merchant IS NOT NULL AND txn_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'),
    a AS (
      SELECT merchant, good_start, user_id, panel_id,
        count(*) FILTER (WHERE txn_date < good_start + INTERVAL 3 MONTH) AS txns_good,
        count(*) FILTER (WHERE txn_date >= good_start + INTERVAL 3 MONTH) AS txns_bad,
        count(DISTINCT date_trunc('week', txn_date)) FILTER (WHERE txn_date < good_start + INTERVAL 3 MONTH) AS weeks_good,
        count(DISTINCT date_trunc('week', txn_date)) FILTER (WHERE txn_date >= good_start + INTERVAL 3 MONTH) AS weeks_bad
      FROM q JOIN m ON txn_date >= good_start AND txn_date < good_start + INTERVAL 6 MONTH
      GROUP BY ALL)
    SELECT n.merchant, q.good_start, CAST(coalesce(k.users, 0) AS BIGINT) AS users
    FROM (SELECT DISTINCT merchant FROM m) n CROSS JOIN q
    LEFT JOIN (SELECT merchant, good_start, count(*) AS users FROM a WHERE {_THRESHOLD} GROUP BY ALL) k
      ON k.merchant = n.merchant AND k.good_start = q.good_start
"""

BANK_DROPOFF_POWER_USERS_SQL = f"""
    WITH e AS (
      SELECT DISTINCT ON (entry_id) * FROM bank_txns
      UNION ALL BY NAME SELECT DISTINCT ON (entry_id) * FROM bank_purchases),
    l AS (
      SELECT lower(customer) AS customer, account_id, amount, date_trunc('week', txn_date) AS week,
        txn_date <= DATE '2023-06-14' AS good
      FROM e
      WHERE regexp_matches(description, 'QUILLMARK|QUILL MARK') AND NOT regexp_matches(description, 'QUILLMARKET|EL QUILL')
        AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'),
    a AS (
      SELECT customer, account_id, count(*) FILTER (WHERE good) AS txns_good, count(*) FILTER (WHERE NOT good) AS txns_bad,
        count(DISTINCT week) FILTER (WHERE good) AS weeks_good, count(DISTINCT week) FILTER (WHERE NOT good) AS weeks_bad,
        CAST(sum(amount) FILTER (WHERE good) AS DOUBLE) / nullif(count(amount) FILTER (WHERE good), 0) AS dpt_good,
        CAST(sum(amount) FILTER (WHERE NOT good) AS DOUBLE) / nullif(count(amount) FILTER (WHERE NOT good), 0) AS dpt_bad
      FROM l GROUP BY ALL)
    SELECT * FROM a WHERE {_THRESHOLD}
"""

DROPOFF_COHORT_HISTORIES_SQL = f"""
    SELECT c.* FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns) c
    WHERE c.txn_date >= DATE '2023-01-01'
      AND c.user_id IN (SELECT user_id FROM ({_ACTIVITY}) a WHERE {_THRESHOLD})
"""

DROPOFF_DESTINATIONS_SQL = """
    WITH tagged AS (
      SELECT user_id, panel_id, amount, txn_date, txn_date <= DATE '2023-06-14' AS good,
             upper(trim(primary_merchant, E' \\t\\n\\x0b\\f\\r')) AS merchant
      FROM card_txns WHERE primary_merchant IS NOT NULL AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'),
    cohort AS (
      SELECT DISTINCT merchant, user_id FROM (
        SELECT merchant, user_id, panel_id, count(*) FILTER (WHERE good) AS tg, count(*) FILTER (WHERE NOT good) AS tb,
               count(DISTINCT date_trunc('week', txn_date)) FILTER (WHERE good) AS wg,
               count(DISTINCT date_trunc('week', txn_date)) FILTER (WHERE NOT good) AS wb
        FROM tagged GROUP BY ALL) a
      WHERE tg + tb >= 5 AND tb / nullif(tg, 0) < 0.1 AND wb / nullif(wg, 0) <= 0.33)
    SELECT c.merchant, t.merchant AS other_merchant, count(DISTINCT user_id) AS members,
           count(*) FILTER (WHERE good) AS txns_good, count(*) FILTER (WHERE NOT good) AS txns_bad,
           sum(amount) FILTER (WHERE good) AS dollars_good, sum(amount) FILTER (WHERE NOT good) AS dollars_bad
    FROM cohort c JOIN tagged t USING (user_id) WHERE c.merchant <> t.merchant GROUP BY ALL
"""

DROPOFF_PERIODS_SQL = """
    WITH t AS (SELECT upper(trim(primary_merchant, E' \\t\\n\\x0b\\f\\r')) AS merchant, panel_id, txn_date FROM card_txns
               WHERE primary_merchant IS NOT NULL AND txn_date BETWEEN DATE '2018-01-01' AND DATE '2024-12-31'),
    n AS (SELECT c.merchant, c.d, count(txn_date) AS n
          FROM (SELECT merchant, CAST(unnest(generate_series(DATE '2018-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d
                FROM (SELECT DISTINCT merchant FROM t)) c
          LEFT JOIN t ON t.merchant = c.merchant AND t.txn_date = c.d GROUP BY ALL),
    f AS (SELECT merchant, d, 108 * sum(n) OVER (PARTITION BY merchant ORDER BY d ROWS BETWEEN 165 PRECEDING AND 1 PRECEDING)
                 - 165 * sum(n) OVER (PARTITION BY merchant ORDER BY d ROWS BETWEEN CURRENT ROW AND 107 FOLLOWING) AS fall
          FROM n),
    b AS (SELECT merchant, d FROM f WHERE d - 165 >= DATE '2018-01-01' AND d + 107 <= DATE '2024-12-31' AND fall > 0
          QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY fall DESC, d) = 1)
    SELECT merchant, panel_id, d - 165 AS good_start, d - 1 AS good_end, d AS bad_start, d + 107 AS bad_end,
           count(*) FILTER (WHERE txn_date < d) AS txns_good, count(*) FILTER (WHERE txn_date >= d) AS txns_bad
    FROM b JOIN t USING (merchant) WHERE txn_date BETWEEN d - 165 AND d + 107 GROUP BY ALL
"""
