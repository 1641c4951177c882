"""turnstile: a Spark warehouse for building access control.

Card-swipe messages are validated and landed, CSV snapshots of people,
departments, gates, locations and passcards become versioned (type 2)
dimensions, landed passages are enriched into a fact table, and marts of
gate throughput and gate activity are kept current incrementally.  Every job
is a DataFrame plan; see README.md for the module map.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
