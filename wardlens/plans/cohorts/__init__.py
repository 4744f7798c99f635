"""Analysis datasets and summary tables for cohort studies."""
