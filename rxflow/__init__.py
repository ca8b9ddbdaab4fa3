"""rxflow: monthly prescribing data on Spark.

Loads monthly JSON extracts incrementally into a month-partitioned bronze
table, refines them into a prescriber dimension and typed prescription facts,
and answers ranking, cost, trend, data-quality and practice-history questions
as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
