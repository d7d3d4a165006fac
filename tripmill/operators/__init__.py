"""Generic DataFrame operators, independent of the taxi trip domain."""
