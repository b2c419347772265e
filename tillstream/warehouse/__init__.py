"""Warehouse tables, the batch jobs that populate them, and the queries they serve."""
