"""The stock ledger and its derived outputs: journal, audit trail, alerts and stock reports."""
