"""Data quality: checks on incoming batches, audits of stored tables, and schema drift in API payloads."""
