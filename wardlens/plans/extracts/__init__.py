"""Core extracts: demographics, diagnoses, sepsis, vital signs, ventilation and mortality."""
