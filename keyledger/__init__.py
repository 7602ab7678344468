"""Spark jobs for a keyed record stream.

Read a topic of binary records, decode and check each payload, keep an audit trail, route records by
ordered name rules, and keep running counts per key as a restartable change feed. See the README.
"""
