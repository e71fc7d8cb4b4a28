"""Reusable DataFrame operators: current-row views, erasure, quality rules, sequence folds."""
