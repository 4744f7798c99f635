"""Analyses of intensive care units: patient transfers and occupancy."""
