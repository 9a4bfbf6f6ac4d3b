"""plancast: supply-planning analytics on Spark.

The package turns a component buyer's planning extracts (disposition, supplier
plan, master data, attach rates, option forecast, purchase-order template) into
planning tables: cleaned long facts, projected group balances with shortage
flags, supply schedules with buyers' tracking edits, attach-rate statistics,
demand rates and purchase-order files.

Layout:

- ``functions``: column expressions (calendar, text and number rules).
- ``sources``: readers for the landed extracts and for raw workbooks.
- ``operators``: DataFrame -> DataFrame transformations, one module per domain.
- ``plans``: end-to-end queries over an extract folder, and report jobs that
  write their tables.
- ``streaming``: incremental ingestion jobs built on Structured Streaming.
- ``sinks``: writers for tables, keyed partitions, CSV exports and reports.
"""

__version__ = "0.1.0"
