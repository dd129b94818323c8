"""Generic DataFrame operators; they know no survey column names."""
