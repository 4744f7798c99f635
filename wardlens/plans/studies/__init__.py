"""Jobs that process all research requests in the ``studies`` table in one pass over the data."""
