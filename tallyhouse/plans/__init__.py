"""Job definitions that connect inputs, operators and output tables, and the reports built on those tables."""
