"""Analyses of mechanical ventilation: sensitivity to its definition, and weaning outcomes."""
