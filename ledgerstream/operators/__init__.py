"""DataFrame -> DataFrame jobs: changes, facts, analytics, integrity and capture."""
