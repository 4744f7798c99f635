"""Output sinks: folders and tables on shared cluster storage."""
