"""Domain-agnostic DataFrame operators that take keys, rules and columns as arguments."""
