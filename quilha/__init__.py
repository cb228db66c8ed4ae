"""quilha: retail analytics for a boating-goods shop, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for the stored tables, landed CSV files and JDBC reports.
* ``functions`` - column expressions (calendar, money, text, cell kinds).
* ``operators`` - reusable DataFrame building blocks (sales lines, latest
  versions, gap filling, moving averages, cosine similarity, hierarchies).
* ``plans``     - the end-to-end jobs: weekday sales, elite customers, demand
  forecast, recommendations, profiles, silver tables and CSV ingestion.
* ``streaming`` - Structured Streaming versions of the order and stock feeds.
"""

__version__ = "0.1.0"
