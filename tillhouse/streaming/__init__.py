"""Structured Streaming versions of the loads and marts.

Invoices can arrive months late and must still be counted, so no stream uses a watermark. Running totals are kept
in Spark's state store, one entry per key. State that grows with every line is looked up in stored tables instead.
"""
