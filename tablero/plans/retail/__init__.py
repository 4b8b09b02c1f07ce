"""Retail reports: invoices, customers' credit, incomes and store cards."""
