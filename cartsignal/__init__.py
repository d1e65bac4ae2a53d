"""cartsignal: purchase-intent analytics for shop clickstreams on Apache Spark.

The library turns a raw event log (views, carts, orders, follows, clicks), a user
file, a candidate product file and weekly review snapshots into point-in-time
features, labels, event sequences, model scores, evaluation figures and
one-item-per-user recommendations.  Every operator is a plain function from
DataFrames to DataFrames, planned by Catalyst and run by Spark executors.

Sub-packages:

* ``sources``   typed readers, ingestion jobs and writers
* ``functions`` column expressions shared by the operators (dayparts, ratios, dates)
* ``operators`` the building blocks: features, sessions, labels, sequences, metrics
* ``plans``     end-to-end jobs that read a folder of tables and return a result
* ``streaming`` Structured Streaming jobs over the event log
"""

__version__ = "0.1.0"
