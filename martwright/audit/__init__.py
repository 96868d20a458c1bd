"""Feed audits covering late arrivals, duplicates, rejected records, anomalies and PII."""
