"""Data releases for use outside the team that owns the records."""
