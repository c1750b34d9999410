"""Batch jobs over the raw tables: staging, the star schema, audits, measures and reports."""
