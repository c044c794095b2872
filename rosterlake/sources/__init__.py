"""Readers for the shared drive, the CSV landing zone and the calendar."""
