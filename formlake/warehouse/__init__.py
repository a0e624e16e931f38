"""Warehouse tables and the batch jobs that maintain them."""
