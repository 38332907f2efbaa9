"""Sources: topics, landed API responses, archives and delimited exports."""
