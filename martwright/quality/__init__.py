"""Data quality check definitions, the quality gate that runs them, and reconciliations for diagnosing failures."""
