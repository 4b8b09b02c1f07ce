"""Reusable relational steps shared by the reports."""
