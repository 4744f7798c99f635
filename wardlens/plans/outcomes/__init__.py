"""ICU patient outcomes: mortality, survival and readmission."""
