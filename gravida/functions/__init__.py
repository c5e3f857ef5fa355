"""Column-level functions: parsing, risk rules, message text and stored predictions."""
