"""Statistical and machine learning models.

Each model is fitted either with Spark ML or from sufficient statistics whose size does not depend
on the number of patients.
"""
