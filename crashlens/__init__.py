"""crashlens: outcome and risk-factor analysis of incident tables on Spark.

The package reads raw crash records (numbers still as text, dirty categories,
re-delivered rows), types them once, and answers "which factors go with severe
outcomes?" with rates, crosstabs, distribution summaries, trends, rankings,
association measures and random-forest attribution. Every result is a Spark
DataFrame computed on the executors.

Layout:

- ``sources``: reading raw tables and CSV files, writing result tables.
- ``functions``: column expressions (number parsing, labels, flags).
- ``operators``: generic table operators that take column names or columns.
- ``plans``: the crash-study analyses composed from the operators.
- ``streaming``: Structured Streaming versions of the ingest and trend jobs.
"""

__version__ = "0.1.0"
