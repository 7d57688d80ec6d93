"""salesflow: a Spark engine for daily order-file ingest and sales reporting.

CSV deliveries from many senders land in a shared area, each with its own
delimiter, column order and dirt. salesflow parses every file by its own
dialect, cleans ids, amounts and dates, sets aside the rows it cannot use,
upserts the rest by order id into one order table, and answers the dashboard
reports over that table. Everything runs as DataFrame plans, so Catalyst and
adaptive execution choose the physical strategy.

Subpackages:

- ``functions``: Column expressions (id cleaning, amount and date parsing,
  CSV field splitting).
- ``sources``: readers of the landing area, uploads and the stored table.
- ``operators``: cleaning, keyed merge, ledger, reports and profiles.
- ``plans``: whole jobs (batch ingest, rebuild, snapshot commits) and the
  ``(spark, folder)`` job functions.
- ``streaming``: Structured Streaming variants of the ingest and monitors.
- ``sinks``: writers (CSV export, JSON records, partitioned landings).
"""

__version__ = "0.1.0"
