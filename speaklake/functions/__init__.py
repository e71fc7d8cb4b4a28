"""Column expressions shared by the jobs: local dates, exact rounding, id checks, classifiers."""
