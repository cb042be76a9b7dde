"""Table schemas and the readers and writers that enforce them."""
