"""Generic DataFrame operators, independent of any regulatory regime."""
