"""Storage I/O: raw inputs, stored tables, CSV import and export, and scratch space."""
