"""sluice: a Spark-native data-quality engine.

It profiles tables for common defects, repairs and normalizes them, enforces
table contracts, and routes every rejected row to a dead-letter output with its
reason.  To test such jobs at scale it also injects the same defects
reproducibly into any table, and renders and parses syslog and XML event logs.

Everything is expressed with DataFrame, Spark SQL and Structured Streaming
operations, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
