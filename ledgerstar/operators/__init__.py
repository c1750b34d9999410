"""Audit and publishing logic shared across jobs."""
