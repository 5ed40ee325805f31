"""Order-to-cash analytics on Spark.

Rebuilds current sales items from replicated change logs, traces each order
item through delivery to invoice, and reports ordered, delivered, billed and
pending quantities, all as lazy DataFrame transformations.

Layout:

* ``sources``   -- typed readers for the ERP tables, CSV extract parsing and
  replication-table creation.
* ``functions`` -- Column-level helpers (status decoding, labels, dates).
* ``operators`` -- reusable DataFrame building blocks (change-log resolution,
  document-flow edges, header attributes, top-k).
* ``plans``     -- the reports and checks, one function per query.
* ``streaming`` -- Structured Streaming jobs over appended log and extract files.
* ``run``       -- command-line runner: ``python -m ordertrail.run <job> <data_dir> <output>``.
"""

__version__ = "0.1.0"
