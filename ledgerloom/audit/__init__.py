"""Audit checks and reports across the payroll, stock and exam logs and their audit trails."""
