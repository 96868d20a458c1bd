"""Structured Streaming jobs that keep tables up to date as files and rows arrive.

Feed data can arrive months late and includes corrections, so no job uses an event-time watermark,
which would drop late rows. Every job can be stopped and restarted at any point with the same result.
"""
