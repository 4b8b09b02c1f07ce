"""Library reports: loans per staff member, stock control, fines."""
