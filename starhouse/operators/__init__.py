"""Generic DataFrame operators, independent of the warehouse's own tables."""
