"""Master data, the student roster and documents, with their constraints."""
