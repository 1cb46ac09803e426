"""Business records on Spark: sales marts, payroll, stock, exams, master data and access."""

__version__ = "0.1.0"
