"""Comorbidity jobs. A diagnosis is a dictionary code and version, counted once per admission."""
