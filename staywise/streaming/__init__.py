"""Structured Streaming jobs that incrementally maintain output tables.

Every result matches its batch equivalent regardless of arrival order, micro-batch size or restarts.
Rows can arrive arbitrarily late, so no job uses a watermark. Simple counts use streaming aggregations.
Where a late row can change the interpretation of earlier rows, the job persists those rows in a history
table, and each micro-batch reads back only the subset it can affect.
"""
