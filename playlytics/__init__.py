"""playlytics: a PySpark job library for music play events.

It types two raw play feeds (XML from the web client, headerless CSV from the
mobile client), drops incomplete plays, fills missing artists and regions from
lookup tables, stores the result as a Parquet fact table partitioned by daily
delivery, and reports on it: top stations, listening time by subscription
state, artists played by their followers, royalty-earning songs and the
heaviest unsubscribed listeners, plus data-quality, streaming, sketch, graph
and model jobs over the same tables.

Every transformation is a DataFrame-in, DataFrame-out function built from
Spark's own expressions, so Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
