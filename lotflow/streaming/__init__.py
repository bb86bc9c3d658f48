"""Structured Streaming versions of the jobs, driven by incoming files and state table changes.

Late data is always accepted, so no query sets a watermark. Most persist their state in state
tables. Three use Spark's state store, which grows with their history: relisting episodes store each
vehicle's auction dates, ledger health stores every distinct ledger row, and offer pairing stores
unmatched prices and mileages.
"""
