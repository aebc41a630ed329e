"""Domain-agnostic DataFrame operators that take keys, columns and bounds as arguments."""
