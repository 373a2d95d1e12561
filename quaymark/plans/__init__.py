"""Idempotent jobs that write the warehouse tables."""
