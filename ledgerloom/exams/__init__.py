"""Exam submissions, grades, corrections and report cards."""
