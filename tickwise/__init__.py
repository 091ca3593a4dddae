"""tickwise: trade-stream analytics on Spark.

Decodes and validates JSON trade messages, stores each trade once, computes
per-symbol window metrics (tumbling, sliding, late-row policies), answers the
dashboard reports, and trains and applies per-symbol anomaly detectors
(z-score rules and isolation forests). Every job is a DataFrame plan; the
streaming jobs reuse the batch operators inside Structured Streaming.
"""

__version__ = "0.1.0"
