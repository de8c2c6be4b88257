"""ledgerlens: Spark-native analytics for a retail-bank transaction ledger.

The package turns a raw, dirty ledger into a canonical typed table and runs
profiling, data-quality, segmentation, activity-pattern and risk reports on it
as lazy DataFrame operators. Every operator is a function from DataFrames to a
DataFrame; nothing is collected to the driver.

Layout:

* ``sources``   reading and normalising the raw inputs, and writing tables
* ``functions`` shared column expressions (exact rounding, tiers, calendar)
* ``operators`` the reports themselves
* ``plans``     runnable jobs that read a folder of tables and store results
* ``streaming`` Structured Streaming versions of the ledger loads and reports
"""

__version__ = "0.1.0"
