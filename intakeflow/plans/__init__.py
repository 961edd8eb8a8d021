"""Composite jobs and the named queries."""
