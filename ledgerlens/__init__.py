"""ledgerlens: consumer-transaction analytics on Spark DataFrames.

The package answers the questions a transaction-data team asks every week:

* which heavy customers of a merchant went quiet between two periods
  (``plans.dropoff``), and what those customers bought (``plans.history``);
* how a change to a merchant-tagging rule moves the captured transactions and
  their weekly dollar, transaction and user metrics (``plans.rules``);
* whether two separately tagged restaurant tables agree by day, channel and
  total (``plans.reconcile``);
* keeping the raw card feed clean, de-duplicated and monitored
  (``plans.ingest``, ``plans.monitoring``, ``streaming``).

Every operator takes and returns a lazy ``DataFrame`` built from Spark's own
expressions, so Catalyst plans the work and the functions chain with
``DataFrame.transform``.  Parameterised entry points over a folder of tables
live in ``ledgerlens.jobs``.
"""

__version__ = "0.3.0"
