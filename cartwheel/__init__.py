"""cartwheel: order and customer analytics for an online shop, written for Spark.

The package is organised by what each part does:

* ``cartwheel.functions``  column expressions: exact rounding, month keys, text rules, labels
* ``cartwheel.sources``    readers with declared schemas, CSV ingest and repair, report export
* ``cartwheel.operators``  DataFrame-to-DataFrame stages (cleaning, flags, aggregates, ranking, dedup)
* ``cartwheel.plans``      end-to-end analyses and reports over the shop tables in a folder
* ``cartwheel.streaming``  the order and status feeds processed as Structured Streaming queries

Every analysis is declared with the DataFrame API and left to Catalyst to plan; no Python
UDF sits in a hot path.
"""

__version__ = "0.1.0"
