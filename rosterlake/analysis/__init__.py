"""Analyses beyond the dashboard: peer comparisons, staffing patterns, history and ownership."""
