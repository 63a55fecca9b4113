"""Generic DataFrame operators, independent of the trip schema and the storage layer."""
