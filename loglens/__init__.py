"""loglens: log and event-stream analytics on Spark DataFrames.

The library turns raw text logs (web access lines, game server events, order
messages, click URLs, plain text) into typed tables and computes the reports a
log team runs over them: word frequencies, per-group rankings, traffic by IP
location, user retention and running order revenue.

Layout:

* ``loglens.functions`` - column expressions (IPv4 numbers, tokens, log times).
* ``loglens.sources``   - file, JDBC, Kafka and socket readers and the sinks.
* ``loglens.operators`` - DataFrame-to-DataFrame building blocks.
* ``loglens.plans``     - named reports over a folder of Parquet tables.
* ``loglens.streaming`` - the same transforms as checkpointed streaming queries.

Every operator is a plain function from DataFrames to a DataFrame, so batch and
streaming inputs share one implementation.
"""

__version__ = "0.1.0"
