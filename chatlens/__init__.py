"""chatlens: chat-message analytics on Apache Spark.

The library validates message export files, publishes them as keyed JSON
envelopes, decodes the envelope stream, keeps three running counts (per word,
per calendar month and per author) in keyed tables that survive restarts, and
builds the reports that read those tables.  Every step is a plain
``DataFrame -> DataFrame`` (or ``Column -> Column``) function, so the same code
serves batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
