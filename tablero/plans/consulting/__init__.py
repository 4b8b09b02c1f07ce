"""Consulting reports: jobs per consultant, company and sector; fees and pay."""
