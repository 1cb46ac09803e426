"""Payslips, salary changes and department statements."""
