"""tillstar: a Spark-native star-schema warehouse for point-of-sale exports.

The package turns dated catalog, order and order-line exports into a tested
star schema: typed staging tables, a Type-2 item history derived from periodic
catalog snapshots, a sales fact joined as-of to the item version valid on each
sale date, daily summaries, data-quality checks and incremental maintenance.

Layout:

* ``functions``  column expressions (surrogate keys, strict parsing, money, ratios)
* ``operators``  DataFrame-to-DataFrame building blocks (SCD2, as-of join, checks, ...)
* ``sources``    feed schemas, CSV and table readers, file manifest, ledger, sinks
* ``plans``      complete jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming versions of the loaders and the fact
"""

__version__ = "0.1.0"
