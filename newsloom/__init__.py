"""newsloom: news collection and analytics as Spark DataFrame jobs.

The library turns landed news payloads (feed XML, headline-API JSON, forum
listings, social search responses and scraped HTML pages) and merged batch
files into one article table, drops stale and already-seen stories, labels
them, and reports on sources, runs, topics and trends.

Every operator is a ``DataFrame -> DataFrame`` function; job functions in
``newsloom.plans`` and ``newsloom.streaming`` take ``(spark, tables_dir)``
and read the named Parquet tables from that folder.
"""

__version__ = "0.1.0"
