"""Rule-review jobs: how a change to a merchant-tagging rule moves the captured rows.

Default settings: the rules stored in ``tag_rules`` under ids 5007 (wide
capture), 5014 (current rule) and 5021 (suggested rule), all for
``QUILLMARK BURRITO``; history from 2018-01-01, trend charts from
2023-01-01, debits and credits both reviewed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.jobs.ingest import load_card_txns
from ledgerlens.operators.filters import prepare_transactions
from ledgerlens.plans import rules as plan
from ledgerlens.sources.storage import overwrite_table, read_saved, save_named_table, workspace, write_report
from ledgerlens.sources.tables import read_table

WIDE_RULE_ID = 5007
CURRENT_RULE_ID = 5014
SUGGESTED_RULE_ID = 5021
START = dt.date(2018, 1, 1)
TREND_SINCE = dt.date(2023, 1, 1)
MAX_PANELS = 10_000

# A draft of rules for another merchant, not stored yet.
DRAFT_START = dt.date(2021, 1, 1)
DRAFT_WIDE = "description RLIKE 'EL ?QUILL'"
DRAFT_CURRENT = f"{DRAFT_WIDE} AND amount <= 1500 AND description RLIKE 'ONLINE|WWW|APP'"
DRAFT_SUGGESTED = "description RLIKE 'EL ?QUILL ?(CANTINA)? ?ON' AND description NOT RLIKE 'ONTARIO'"


def _capture(spark: SparkSession, tables_dir: str, wide_id: int, start: dt.date) -> DataFrame:
    tag_rules = read_table(spark, tables_dir, "tag_rules")
    wide = plan.rule_by_id(tag_rules, wide_id)
    return plan.wide_capture(read_table(spark, tables_dir, "card_txns"), wide.predicate, start)


def _rule(spark: SparkSession, tables_dir: str, rule_id: int) -> str:
    return plan.rule_by_id(read_table(spark, tables_dir, "tag_rules"), rule_id).predicate


def _panel_ids(spark: SparkSession, tables_dir: str) -> list[int]:
    return _bounded_ids(read_table(spark, tables_dir, "panels"))


def _bounded_ids(rows: DataFrame) -> list[int]:
    """The panel ids among ``rows``, which become columns of the pivots."""
    panels = rows.select("panel_id").distinct().orderBy("panel_id")
    ids = [r.panel_id for r in panels.limit(MAX_PANELS + 1).collect()]
    if len(ids) > MAX_PANELS:
        raise ValueError(f"more than {MAX_PANELS} panels: too many pivot columns")
    return ids


def wide_capture(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    start: dt.date = START,
    refresh: bool = False,
    debit: bool = True,
    credit: bool = True,
) -> DataFrame:
    """Candidate rows of a rule review, saved under the rule id and reused unless refreshed.

    The name also holds the start date and a digest of the rule's text, so a copy is
    reused only for the same rule and span.  It does not follow a growing feed.
    """
    wide = _rule(spark, tables_dir, wide_id)
    digest = hashlib.sha1(wide.encode()).hexdigest()[:10]
    target = workspace(spark, tables_dir, "rules", f"wide_capture_{wide_id}_{start}_{digest}")
    return plan.wide_capture(
        read_table(spark, tables_dir, "card_txns"), wide, start, debit, credit, capture_target=target, refresh=refresh
    )


def clean_transactions(spark: SparkSession, tables_dir: str, start: dt.date = START) -> DataFrame:
    """Card rows from a start date with the description upper-cased, ready for rule matching."""
    return prepare_transactions(read_table(spark, tables_dir, "card_txns"), start)


def captured_old(spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID) -> DataFrame:
    """Captured rows the current rule tags."""
    return plan.captured_old(_capture(spark, tables_dir, wide_id, START), _rule(spark, tables_dir, old_id))


def captured_new(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Captured rows the suggested rule tags."""
    return plan.captured_new(_capture(spark, tables_dir, wide_id, START), _rule(spark, tables_dir, new_id))


def possible_matches(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Captured rows the suggested rule rejects, for review as possible misses."""
    return plan.possible_matches(_capture(spark, tables_dir, wide_id, START), _rule(spark, tables_dir, new_id))


def rule_additions(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    old_id: int = CURRENT_RULE_ID,
    new_id: int = SUGGESTED_RULE_ID,
) -> DataFrame:
    """Rows the rule change gains."""
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.rule_additions(wide, _rule(spark, tables_dir, old_id), _rule(spark, tables_dir, new_id))


def rule_removals(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    old_id: int = CURRENT_RULE_ID,
    new_id: int = SUGGESTED_RULE_ID,
) -> DataFrame:
    """Rows the rule change loses."""
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.rule_removals(wide, _rule(spark, tables_dir, old_id), _rule(spark, tables_dir, new_id))


def suggested_description_pivot(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Description by panel counts of the rows the suggested rule tags."""
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.rule_description_pivots(wide, _rule(spark, tables_dir, new_id), _panel_ids(spark, tables_dir))[0]


def possible_description_pivot(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Description by panel counts of the candidates the suggested rule rejects."""
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.rule_description_pivots(wide, _rule(spark, tables_dir, new_id), _panel_ids(spark, tables_dir))[1]


def _description_metrics(spark, tables_dir, which, wide_id, old_id, new_id) -> DataFrame:
    wide = _capture(spark, tables_dir, wide_id, START)
    old, new = _rule(spark, tables_dir, old_id), _rule(spark, tables_dir, new_id)
    rows = {
        "suggested": lambda: plan.captured_new(wide, new),
        "possible": lambda: plan.possible_matches(wide, new),
        "additions": lambda: plan.rule_additions(wide, old, new),
        "removals": lambda: plan.rule_removals(wide, old, new),
    }[which]()
    return plan.description_metrics(rows)


def suggested_description_metrics(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Metrics per type, panel and description of the rows the suggested rule tags."""
    return _description_metrics(spark, tables_dir, "suggested", wide_id, old_id, new_id)


def possible_description_metrics(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Metrics per type, panel and description of the candidates the suggested rule rejects."""
    return _description_metrics(spark, tables_dir, "possible", wide_id, old_id, new_id)


def addition_description_metrics(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Metrics per type, panel and description of the rows the change gains."""
    return _description_metrics(spark, tables_dir, "additions", wide_id, old_id, new_id)


def removal_description_metrics(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Metrics per type, panel and description of the rows the change loses."""
    return _description_metrics(spark, tables_dir, "removals", wide_id, old_id, new_id)


def _measures(spark, tables_dir, wide_id, old_id, new_id) -> DataFrame:
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.side_measures(wide, _rule(spark, tables_dir, old_id), _rule(spark, tables_dir, new_id))


def weekly_metrics_long(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID
) -> DataFrame:
    """Weekly metrics of the current rule's captured rows, one row per metric."""
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.weekly_metrics_long(plan.captured_old(wide, _rule(spark, tables_dir, old_id)), "Old")


def compare_metrics(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Weekly metrics under the current and suggested rule side by side, with the relative change."""
    return plan.compare_side_measures(_measures(spark, tables_dir, wide_id, old_id, new_id))


def compare_metrics_wide(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    old_id: int = CURRENT_RULE_ID,
    new_id: int = SUGGESTED_RULE_ID,
    since: dt.date = START,
) -> DataFrame:
    """One row per week with both rules' six metrics summed over types and panels."""
    return plan.compare_side_measures_wide(_measures(spark, tables_dir, wide_id, old_id, new_id), since)


def metrics_pivot_round_trip(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, old_id: int = CURRENT_RULE_ID
) -> DataFrame:
    """The per-group weekly metrics rebuilt from their long form."""
    return plan.metrics_round_trip(weekly_metrics_long(spark, tables_dir, wide_id, old_id))


def rule_trend(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    old_id: int = CURRENT_RULE_ID,
    new_id: int = SUGGESTED_RULE_ID,
    since: dt.date = TREND_SINCE,
) -> DataFrame:
    """Transactions per Monday week under each rule since a date."""
    wide = _capture(spark, tables_dir, wide_id, START)
    return plan.rule_trend(wide, _rule(spark, tables_dir, old_id), _rule(spark, tables_dir, new_id), since)


def monthly_debit_series(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, new_id: int = SUGGESTED_RULE_ID
) -> DataFrame:
    """Debit transactions per month that the suggested rule captures."""
    return plan.monthly_series(captured_new(spark, tables_dir, wide_id, new_id), debits_only=True)


def rule_tag_agreement(
    spark: SparkSession, tables_dir: str, wide_id: int = WIDE_RULE_ID, rule_id: int = CURRENT_RULE_ID
) -> DataFrame:
    """Cross-count of the current rule's outcome against the upstream merchant tag."""
    rule = plan.rule_by_id(read_table(spark, tables_dir, "tag_rules"), rule_id)
    return plan.rule_tag_agreement(_capture(spark, tables_dir, wide_id, START), rule.predicate, rule.merchant)


def rule_review_report(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    old_id: int = CURRENT_RULE_ID,
    new_id: int = SUGGESTED_RULE_ID,
    refresh: bool = True,
) -> DataFrame:
    """Write the seven-table review of a rule change; return each table's name, path and row count.

    The capture is built afresh, so the report covers the feed as it is now, and
    flagged with both rule results once, so the seven tables read a
    small saved table instead of evaluating the regexes seven times.
    """
    paths = _write_stored_review(spark, tables_dir, wide_id, old_id, new_id, refresh)
    summaries = [
        read_saved(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def _write_stored_review(spark, tables_dir, wide_id, old_id, new_id, refresh) -> dict[str, str]:
    """Write the review tables of stored rules; returns the path of each."""
    folder = workspace(spark, tables_dir, "rules", f"review_{wide_id}_{old_id}_{new_id}")
    capture = wide_capture(spark, tables_dir, wide_id, START, refresh)
    old, new = _rule(spark, tables_dir, old_id), _rule(spark, tables_dir, new_id)
    flagged = overwrite_table(plan.with_rule_flags(capture, old, new), f"{folder}/flagged_capture")
    return write_report(plan.rule_review_report(flagged, old, new, _panel_ids(spark, tables_dir)), f"{folder}/report")


def rule_review_report_tables(
    spark: SparkSession,
    tables_dir: str,
    wide_id: int = WIDE_RULE_ID,
    old_id: int = CURRENT_RULE_ID,
    new_id: int = SUGGESTED_RULE_ID,
) -> DataFrame:
    """Write the review of a rule change and return the written tables as one long table.

    One row per measure of every report row, so that the report can be checked or
    loaded without knowing the shape of each table.  It covers the feed as it is now.
    """
    paths = _write_stored_review(spark, tables_dir, wide_id, old_id, new_id, refresh=True)
    return plan.long_report({name: read_saved(spark, path) for name, path in paths.items()})


def draft_rule_review(
    spark: SparkSession,
    tables_dir: str,
    wide: str = DRAFT_WIDE,
    current: str = DRAFT_CURRENT,
    suggested: str = DRAFT_SUGGESTED,
    start: dt.date = DRAFT_START,
    debit: bool = True,
    credit: bool = False,
    table: str = "draft_rule_candidates",
) -> DataFrame:
    """Review rules given as text, before any of them is stored.

    The candidates, with both rules' results, are saved as the catalog table ``table``,
    and the seven review tables are written beside it.  Returned are dollars,
    transactions and users by both results and description.  The description pivots have a
    column for each panel among the candidates.
    """
    folder = workspace(spark, tables_dir, "rules", "drafts", table)
    capture = plan.wide_capture(read_table(spark, tables_dir, "card_txns"), wide, start, debit, credit)
    flagged = save_named_table(plan.with_rule_flags(capture, current, suggested), table, folder)
    panels = _bounded_ids(flagged.where("panel_id IS NOT NULL"))
    write_report(plan.rule_review_report(flagged, current, suggested, panels), f"{folder}/report")
    return plan.outcome_totals(flagged)


def retag_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag the clean card table by the current rules.

    Loads the clean table, evaluates all rules in one pass and saves the tagged table.
    Rows that several merchants claim stay untagged; they are also saved as a conflict
    table that names the ``claimants``.
    """
    rules = [r for r in _all_rules(spark, tables_dir)[1] if r.role == "current"]
    folder = workspace(spark, tables_dir, "rules", "retag")
    tagged = overwrite_table(
        plan.claimed_transactions(load_card_txns(spark, tables_dir), rules), f"{folder}/card_txns_tagged"
    )
    overwrite_table(tagged.where("claims > 1"), f"{folder}/conflicts")
    return tagged.drop("claimants")


def capture_gaps(spark: SparkSession, tables_dir: str, start: dt.date = START) -> DataFrame:
    """Rows that current and suggested rules tag but their merchant's wide capture misses."""
    tag_rules, rules = _all_rules(spark, tables_dir)
    prepared = prepare_transactions(read_table(spark, tables_dir, "card_txns"), start)
    return plan.capture_gaps(prepared, rules, tag_rules)


def _all_rules(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[plan.TagRule]]:
    tag_rules = read_table(spark, tables_dir, "tag_rules")
    return tag_rules, plan.load_rules(tag_rules)


def rule_match_counts(spark: SparkSession, tables_dir: str, start: dt.date = START) -> DataFrame:
    """Rows every stored rule matches and leaves unknown, as a first check of each rule."""
    tag_rules, rules = _all_rules(spark, tables_dir)
    prepared = prepare_transactions(read_table(spark, tables_dir, "card_txns"), start)
    return plan.rule_match_counts(prepared, rules, tag_rules)


def rule_conflicts(spark: SparkSession, tables_dir: str, start: dt.date = START) -> DataFrame:
    """Card rows that the current rules of two or more merchants would tag at once."""
    _, rules = _all_rules(spark, tables_dir)
    prepared = prepare_transactions(read_table(spark, tables_dir, "card_txns"), start)
    return plan.rule_conflicts(prepared, [r for r in rules if r.role == "current"])


def rule_review_all_merchants(spark: SparkSession, tables_dir: str, start: dt.date = START) -> DataFrame:
    """Capture, tag, gain and loss counts of every suggested rule version."""
    tag_rules, rules = _all_rules(spark, tables_dir)
    prepared = prepare_transactions(read_table(spark, tables_dir, "card_txns"), start)
    return plan.rule_review_all_merchants(prepared, rules, tag_rules)


def compare_metrics_all_merchants(spark: SparkSession, tables_dir: str, start: dt.date = START) -> DataFrame:
    """Weekly metric comparison of current and first suggested rule for every merchant."""
    _, rules = _all_rules(spark, tables_dir)
    prepared = prepare_transactions(read_table(spark, tables_dir, "card_txns"), start)
    return plan.compare_metrics_all_merchants(prepared, rules)


# DuckDB statements of the same results.  DuckDB cannot run stored Spark SQL,
# so the wide, current and suggested rules are restated here; the current
# rule's lookbehind "(?<!SQ )\*" becomes a search for '*' after removing
# every "SQ *".

_PREPARED = """
    SELECT txn_id, user_id, panel_id, institution_code, txn_date, posted_at, amount, txn_type,
           upper(description) AS description, primary_merchant, filter_group
    FROM (SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at) FROM card_txns) WHERE txn_date >= DATE '2018-01-01'
"""

_WIDE_RULE = "regexp_matches(description, 'QUILL ?MA')"

_OLD_RULE = r"""(
    (regexp_matches(description, 'QUILLMARK|QUILLMARK ?BUR|QUILLMARKBURRITO')
     AND NOT regexp_matches(description, '\bEL ?QUILL|QUILLMARKET|QUILLMARKA|TIPS? |REFUND'))
    AND amount <= 40
    AND (regexp_matches(regexp_replace(description, 'SQ \*', '', 'g'), '\*')
         OR regexp_matches(description, '\.COM|WWW|MOBIL(E|$)|\WAPP(\W|$)|ONLINE|\WONLIN?E?(\W|\d|$)'))
    AND NOT regexp_matches(description, 'TST\*|\WSTORE(\W|$)'))"""

_NEW_RULE = r"""(regexp_matches(description, 'QUILLMARK ?ON|QUILLMARKBURRITO\.COM')
    AND NOT regexp_matches(description, 'QUILLMARK ?ONTARIO'))"""

_WIDE = f"SELECT * FROM ({_PREPARED}) p WHERE {_WIDE_RULE} AND txn_type IN ('debit', 'credit')"

_OLD_ROWS = f"SELECT * FROM ({_WIDE}) w WHERE {_OLD_RULE}"
_NEW_ROWS = f"SELECT * FROM ({_WIDE}) w WHERE {_NEW_RULE}"
_POSSIBLE_ROWS = f"SELECT * FROM ({_WIDE}) w WHERE NOT {_NEW_RULE}"
_ADDED_ROWS = f"SELECT * FROM ({_WIDE}) w WHERE NOT {_OLD_RULE} AND {_NEW_RULE}"
_REMOVED_ROWS = f"SELECT * FROM ({_WIDE}) w WHERE {_OLD_RULE} AND NOT {_NEW_RULE}"

_PANEL_IDS = [
    10006541, 10006557, 10007013, 10007029, 10008117, 10008123,
    10009401, 10009419, 10010003, 10010021, 10011277, 10012059,
]


def _pivot_sql(rows: str) -> str:
    cols = ", ".join(f'count(*) FILTER (WHERE panel_id = {p}) AS "{p}"' for p in _PANEL_IDS)
    return f"SELECT description, {cols}, count(*) AS total FROM ({rows}) r GROUP BY description"


def _metrics_sql(rows: str) -> str:
    return f"""
    SELECT txn_type, panel_id, description, d AS "Dollars", n AS "Transactions", u AS "Users",
           CAST(d AS DOUBLE) / nullif(n, 0) AS "DPT", CAST(d AS DOUBLE) / nullif(u, 0) AS "DPU",
           CASE WHEN d IS NOT NULL THEN CAST(n AS DOUBLE) / nullif(u, 0) END AS "TPU"
    FROM (SELECT txn_type, panel_id, description, sum(amount) AS d, count(*) AS n, count(DISTINCT user_id) AS u
          FROM ({rows}) r GROUP BY ALL) g"""


def _weekly_sql(rows: str) -> str:
    return f"""
    SELECT txn_type, panel_id, week_end, CAST(d AS DOUBLE) AS "Dollars", CAST(n AS DOUBLE) AS "Transactions",
           CAST(u AS DOUBLE) AS "Users", CAST(d AS DOUBLE) / nullif(n, 0) AS "DPT",
           CAST(d AS DOUBLE) / nullif(u, 0) AS "DPU", CAST(n AS DOUBLE) / nullif(u, 0) AS "TPU"
    FROM (SELECT txn_type, panel_id, txn_date + CAST(7 - dayofweek(txn_date) AS INTEGER) AS week_end,
                 sum(amount) AS d, count(*) AS n, count(DISTINCT user_id) AS u
          FROM ({rows}) r GROUP BY ALL) g"""


_METRIC_NAMES = ["Dollars", "Transactions", "Users", "DPT", "DPU", "TPU"]


def _long_sql(rows: str, prefix: str) -> str:
    wide = _weekly_sql(rows)
    return " UNION ALL ".join(
        f"""SELECT txn_type, panel_id, week_end, '{m}' AS "Metric_Name", "{m}" AS "{prefix}_Metric" FROM ({wide}) w"""
        for m in _METRIC_NAMES
    )


def _week_pivot_sql(long: str, prefix: str, week: str) -> str:
    cols = ", ".join(
        f"""sum("{prefix}_Metric") FILTER (WHERE "Metric_Name" = '{m}') AS "{prefix}_{m}\"""" for m in _METRIC_NAMES
    )
    return f"SELECT week_end AS {week}, {cols} FROM ({long}) l GROUP BY week_end"


WIDE_CAPTURE_SQL = _WIDE
CLEAN_TRANSACTIONS_SQL = _PREPARED
CAPTURED_OLD_SQL = _OLD_ROWS
CAPTURED_NEW_SQL = _NEW_ROWS
POSSIBLE_MATCHES_SQL = _POSSIBLE_ROWS
RULE_ADDITIONS_SQL = _ADDED_ROWS
RULE_REMOVALS_SQL = _REMOVED_ROWS
SUGGESTED_DESCRIPTION_PIVOT_SQL = _pivot_sql(_NEW_ROWS)
POSSIBLE_DESCRIPTION_PIVOT_SQL = _pivot_sql(_POSSIBLE_ROWS)
SUGGESTED_DESCRIPTION_METRICS_SQL = _metrics_sql(_NEW_ROWS)
POSSIBLE_DESCRIPTION_METRICS_SQL = _metrics_sql(_POSSIBLE_ROWS)
ADDITION_DESCRIPTION_METRICS_SQL = _metrics_sql(_ADDED_ROWS)
REMOVAL_DESCRIPTION_METRICS_SQL = _metrics_sql(_REMOVED_ROWS)
WEEKLY_METRICS_LONG_SQL = _long_sql(_OLD_ROWS, "Old")

COMPARE_METRICS_SQL = f"""
    SELECT txn_type, panel_id, week_end, "Metric_Name",
           coalesce("Old_Metric", 0) AS "Old_Metric", coalesce("New_Metric", 0) AS "New_Metric",
           coalesce(round(coalesce("Old_Metric", 0) / nullif(coalesce("New_Metric", 0), 0) - 1, 4), 0) AS pct_delta
    FROM ({_long_sql(_OLD_ROWS, "Old")}) o
    FULL OUTER JOIN ({_long_sql(_NEW_ROWS, "New")}) n USING (txn_type, panel_id, week_end, "Metric_Name")
"""

COMPARE_METRICS_WIDE_SQL = f"""
    SELECT o.week_end, n.new_week_end,
           {", ".join(f'o."Old_{m}"' for m in _METRIC_NAMES)},
           {", ".join(f'n."New_{m}"' for m in _METRIC_NAMES)}
    FROM ({_week_pivot_sql(_long_sql(_OLD_ROWS, "Old"), "Old", "week_end")}) o
    FULL OUTER JOIN ({_week_pivot_sql(_long_sql(_NEW_ROWS, "New"), "New", "new_week_end")}) n
      ON o.week_end = n.new_week_end
    WHERE o.week_end >= DATE '2018-01-01'
"""

METRICS_PIVOT_ROUND_TRIP_SQL = f"""
    SELECT txn_type, panel_id, week_end,
           {", ".join(f'sum("Old_Metric") FILTER (WHERE "Metric_Name" = ' + repr(m) + f') AS "{m}"' for m in _METRIC_NAMES)}
    FROM ({_long_sql(_OLD_ROWS, "Old")}) l GROUP BY txn_type, panel_id, week_end
"""

RULE_TREND_SQL = f"""
    SELECT CAST(date_trunc('week', txn_date) AS DATE) AS week, 'old' AS rule, count(*) AS transactions
    FROM ({_OLD_ROWS}) o WHERE txn_date >= DATE '2023-01-01' GROUP BY 1
    UNION ALL
    SELECT CAST(date_trunc('week', txn_date) AS DATE) AS week, 'new' AS rule, count(*) AS transactions
    FROM ({_NEW_ROWS}) n WHERE txn_date >= DATE '2023-01-01' GROUP BY 1
"""

MONTHLY_DEBIT_SERIES_SQL = f"""
    SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, count(*) AS transactions
    FROM ({_NEW_ROWS}) n WHERE txn_type = 'debit' GROUP BY 1
"""

RULE_TAG_AGREEMENT_SQL = f"""
    SELECT CASE WHEN {_OLD_RULE} THEN 'true' WHEN NOT {_OLD_RULE} THEN 'false' ELSE 'null' END AS rule_result,
           coalesce(upper(trim(primary_merchant)) = 'QUILLMARK BURRITO', false) AS tagged,
           count(*) AS rows, sum(amount) AS amount
    FROM ({_WIDE}) w GROUP BY 1, 2
"""

DRAFT_RULE_REVIEW_SQL = """
    SELECT CASE WHEN o THEN 'true' WHEN NOT o THEN 'false' ELSE 'null' END AS current_result,
           CASE WHEN n THEN 'true' WHEN NOT n THEN 'false' ELSE 'null' END AS suggested_result,
           description, sum(amount) AS "Dollars", count(*) AS "Transactions", count(DISTINCT user_id) AS "Users"
    FROM (SELECT *, regexp_matches(description, 'EL ?QUILL') AND amount <= 1500
                    AND regexp_matches(description, 'ONLINE|WWW|APP') AS o,
                 regexp_matches(description, 'EL ?QUILL ?(CANTINA)? ?ON')
                    AND NOT regexp_matches(description, 'ONTARIO') AS n
          FROM (SELECT * REPLACE (upper(description) AS description) FROM card_txns)
          WHERE txn_date >= DATE '2021-01-01' AND txn_type = 'debit' AND regexp_matches(description, 'EL ?QUILL')) c
    GROUP BY ALL
"""


def _report_part_sql(name: str, sql: str, keys: list[str], measures: list[str]) -> str:
    types = {"txn_type": "VARCHAR", "panel_id": "BIGINT", "week_end": "DATE", "Metric_Name": "VARCHAR", "description": "VARCHAR"}
    columns = ", ".join(f'"{k}"' if k in keys else f'CAST(NULL AS {t}) AS "{k}"' for k, t in types.items())
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS report_table, {columns}, '{m}' AS measure, CAST("{m}" AS DOUBLE) AS value FROM ({sql}) t"""
        for m in measures
    )


_PIVOT_MEASURES = [*map(str, _PANEL_IDS), "total"]
_DESCRIPTION_KEYS = ["txn_type", "panel_id", "description"]

RULE_REVIEW_REPORT_TABLES_SQL = " UNION ALL ".join(
    [
        _report_part_sql(
            "compare_metrics",
            COMPARE_METRICS_SQL,
            ["txn_type", "panel_id", "week_end", "Metric_Name"],
            ["Old_Metric", "New_Metric", "pct_delta"],
        ),
        _report_part_sql("suggested_description_pivot", SUGGESTED_DESCRIPTION_PIVOT_SQL, ["description"], _PIVOT_MEASURES),
        _report_part_sql("possible_description_pivot", POSSIBLE_DESCRIPTION_PIVOT_SQL, ["description"], _PIVOT_MEASURES),
        *[
            _report_part_sql(f"{name}_description_metrics", sql, _DESCRIPTION_KEYS, _METRIC_NAMES)
            for name, sql in (
                ("suggested", SUGGESTED_DESCRIPTION_METRICS_SQL),
                ("possible", POSSIBLE_DESCRIPTION_METRICS_SQL),
                ("addition", ADDITION_DESCRIPTION_METRICS_SQL),
                ("removal", REMOVAL_DESCRIPTION_METRICS_SQL),
            )
        ],
    ]
)
