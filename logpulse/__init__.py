"""logpulse: web-server access-log analytics on Apache Spark, in batch and as streams.

Lines come from log files or from a message topic landed as a table; they are
parsed into typed requests, counted per UTC offset and HTTP status, ranked,
published as a changelog of running totals and folded back into views.
"""

__version__ = "0.1.0"
