"""Load CSV feeds into the raw tables, quarantining invalid records and logging each file's outcome."""
