"""paddock: ranked-contest analytics on Spark.

Turns landed race-data API pages into typed tables, refreshes them
incrementally, derives each entrant's prior form with window functions,
builds leak-aware training sets, trains and evaluates random-forest winner
models with Spark ML, and flags one predicted winner per race.

Every public operator is a ``DataFrame -> DataFrame`` function; ``*_job``
functions take ``(spark, data_dir)``, read the stored tables from that
folder and run one operator over them.
"""

__version__ = "0.1.0"
