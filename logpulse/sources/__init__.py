"""Readers for log files, landed topics and result tables."""
