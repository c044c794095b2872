"""Audits for data loss and corruption in source files and the bronze and silver layers."""
