"""Outputs: relational table with a batch log, topic records, text lines, day-partitioned bar table."""
