"""auditload: audited, incremental batch loads on Apache Spark.

A registry names jobs and their targets; a ledger tracks every registered work
item through pending, running, failed and closed states.  The package finds new
items in source tables, registers them in batches, loads them into append-only
(FINAL) or staging (CHG) targets, reconciles source and target counts, closes or
retries items, applies retention and reports on progress, durations and errors.
Every operator is a DataFrame transformation, so Catalyst and adaptive execution
plan the work.
"""

__version__ = "0.1.0"
