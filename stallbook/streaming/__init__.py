"""Structured Streaming jobs that incrementally update stored tables as feeds arrive.

Rows may arrive months late and must not be dropped, so no job sets a watermark. Long-lived state is
kept in Parquet tables, which scale better than a state store. Each micro-batch reads only the month
partitions it touches, and filters each stored table to the batch's keys before joining.
Results do not depend on arrival order, batch size or restarts.
"""
