"""Table-level operators: de-duplication, first-row flags, exact global ranks."""
