"""Sinks: topics, search indexes, archives, warehouse tables, CSV and cells."""
