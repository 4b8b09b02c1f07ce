"""Payroll reports: workers, cashiers' ticket sales, bonuses, marital status."""
