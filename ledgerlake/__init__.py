"""ledgerlake: relational reporting, SQL dumps and backup restores on Apache Spark.

The library re-expresses three database chores as distributed Spark jobs:

* reports: parameterised Spark SQL templates, led by a per-invoice sales-tax
  summary computed in exact decimal arithmetic, written as spreadsheet
  workbooks with fitted column widths;
* dumps: sets of tables exported as replayable SQL scripts (DDL, optional
  truncation and foreign-key guard, one INSERT per row), written as ordered
  text files without collecting rows;
* restores: backup scripts parsed back into typed tables per tenant, with
  rejected statements quarantined and follow-up user edits applied.

Sub-packages: ``sources`` (table access), ``functions`` (Column expressions),
``operators`` (DataFrame transformations), ``plans`` (runnable jobs that take
a SparkSession and a folder of tables) and ``streaming`` (incremental jobs).
"""

__version__ = "0.1.0"
