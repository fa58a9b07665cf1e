"""orderlake: an e-commerce order lake on Spark.

Raw marketplace exports (orders, order lines, customers, products,
geolocation) are landed as stamped Parquet (bronze), refined (silver) and
modelled as a star schema (gold).  On top of the same tables the package
builds a chronological order-line feed that can be paged, exported as JSON
batches or consumed incrementally with Structured Streaming, plus sales,
customer, delivery, geography and data-quality reports.

Everything is expressed with DataFrame operations so Catalyst plans it and
the work scales with the cluster.  Sub-packages:

* ``sources``    - CSV / Parquet / JSON Lines readers and writers
* ``functions``  - column expressions (time parsing, JSON records, text folding)
* ``operators``  - reusable DataFrame operators (dedup, joins, numbering,
                   exact medians, sketches, graph components, sampling)
* ``plans``      - the jobs and reports, one function per result
* ``streaming``  - Structured Streaming jobs
"""

__version__ = "0.1.0"
