"""Generic column expressions and schema helpers, independent of events and tables."""
