"""Logical plans for the silver and gold tables, expressed as DataFrame transformations."""
