"""Feed schemas and table readers and writers."""
