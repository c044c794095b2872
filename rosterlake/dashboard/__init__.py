"""Datasets for the staffing dashboard: filters, KPIs and charts."""
