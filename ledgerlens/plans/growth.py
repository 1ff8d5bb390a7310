"""How merchants' dollars move: growth among lasting members, and settling months.

Panel members come and go, and card rows arrive late or are restated.  Both blur a
merchant's trend.  ``same_member_growth`` compares a quarter with the one a year
earlier among members active in both, and ``month_revisions`` shows what was known
about each month as time went by.

Both reduce the card rows to small records per member or transaction and give each
record a plus or minus entry for every quarter or month it counts in, so the card
table is never joined to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start, quarter_start, utc_date
from ledgerlens.functions.numeric import safe_ratio
from ledgerlens.functions.text import merchant_key

DOLLARS = "decimal(28,2)"


def _shifted(quarter: Column, years: int) -> Column:
    return F.add_months(quarter, 12 * years)


def same_member_growth(txns: DataFrame) -> DataFrame:
    """Year-over-year dollars per merchant and quarter among members active in both quarters.

    Rows are summed per member, quarter and merchant first.  Each sum then looks at the
    member's other active quarters: it is the current amount of its own quarter if the
    one a year before is active, and the prior amount of the quarter a year later if
    that is.  Untagged rows make a member active but belong to no merchant.
    """
    rows = txns.where(F.col("txn_date").isNotNull()).select(
        "user_id", quarter_start("txn_date").alias("quarter"), merchant_key("primary_merchant").alias("merchant"), "amount"
    )
    active = F.collect_set("quarter").over(Window.partitionBy("user_id"))
    spent = (
        rows.groupBy("user_id", "quarter", "merchant")
        .agg(F.sum("amount").alias("dollars"))
        .withColumn("active", active)
        .where(F.col("merchant").isNotNull())
    )
    zero, quarter = F.lit(0).cast(DOLLARS), F.col("quarter")
    dollars = F.coalesce(F.col("dollars"), zero)

    def entry(years: int, now: Column, before: Column) -> Column:
        both = F.array_contains("active", _shifted(quarter, 1 if years else -1))
        return F.when(
            both, F.struct(_shifted(quarter, years).alias("of"), now.alias("dollars"), before.alias("prior_dollars"))
        )

    entries = F.array_compact(F.array(entry(0, dollars, zero), entry(1, zero, dollars)))
    totals = (
        spent.select("merchant", F.inline(entries))
        .groupBy("merchant", F.col("of").alias("quarter"))
        .agg(*[F.sum(c).cast(DOLLARS).alias(c) for c in ("dollars", "prior_dollars")])
    )
    quarters = rows.groupBy("user_id").agg(F.collect_set("quarter").alias("active"))
    lasting = F.filter("active", lambda q: F.array_contains(F.col("active"), _shifted(q, -1)))
    members = quarters.select(F.explode(lasting).alias("quarter")).groupBy("quarter").agg(F.count(F.lit(1)).alias("members"))
    growth = safe_ratio(F.col("dollars") - F.col("prior_dollars"), F.col("prior_dollars"))
    return totals.join(members, "quarter").select(
        "merchant", "quarter", "members", "dollars", "prior_dollars", growth.alias("growth")
    )


def month_revisions(good: DataFrame) -> DataFrame:
    """Dollars and transactions of each merchant and month, at the end of every month that changed them.

    ``good`` are the valid card rows.  The last version of a transaction posted in a
    month is what is known at its end, until a later month brings another.  A version
    adds its amount from its month on and takes its predecessor's away; the running
    sum of these entries is the state.  Versions without a merchant only take away.
    """
    version = F.struct(
        "posted_at", "amount", "description", "txn_date", merchant_key("primary_merchant").alias("merchant")
    )
    known = (
        good.repartition("txn_id")
        .groupBy("txn_id", month_start(utc_date("posted_at")).alias("known_month"))
        .agg(F.max(version).alias("now"))
        .withColumn("before", F.lag("now").over(Window.partitionBy("txn_id").orderBy("known_month")))
    )

    def entry(which: str, sign: int) -> Column:
        v = F.col(which)
        return F.when(
            v["merchant"].isNotNull(),
            F.struct(
                v["merchant"].alias("merchant"),
                month_start(v["txn_date"]).alias("txn_month"),
                (v["amount"] * F.lit(sign)).alias("dollars"),
                F.lit(sign).alias("transactions"),
            ),
        )

    keys = ["merchant", "txn_month"]
    changes = (
        known.select("known_month", F.inline(F.array_compact(F.array(entry("now", 1), entry("before", -1)))))
        .groupBy(*keys, "known_month")
        .agg(F.sum("dollars").alias("dollars"), F.sum("transactions").alias("transactions"))
        .where("dollars != 0 OR transactions != 0")
    )
    so_far = Window.partitionBy(*keys).orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        *keys,
        "known_month",
        F.sum("dollars").over(so_far).cast(DOLLARS).alias("dollars"),
        F.sum("transactions").over(so_far).alias("transactions"),
    )
