"""Streaming jobs. Each takes a streaming DataFrame, a `Lake` and a `StreamConfig`, and returns the started query.

Watermarks are opt-in, so late data is never dropped by default. Results do not depend on arrival
order, micro-batch boundaries or restarts.
"""
