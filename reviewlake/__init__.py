"""reviewlake: a PySpark engine for marketplace product-review analytics.

The library turns raw review landings and fetched marketplace payloads into a
clean, deduplicated staging table, labels sentiment, and builds a star schema
(product dimension, review fact, three marts) guarded by declarative data
tests.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions so that Catalyst plans the whole chain; jobs in
``reviewlake.plans`` wire operators to tables in a folder.
"""

__version__ = "0.1.0"
