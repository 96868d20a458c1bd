"""Detect and redact personal data (PII) with regex patterns and a character-level neural tagger."""
