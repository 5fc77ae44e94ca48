"""Column-level helpers: text cleaning, channel-input parsing, UTC calendar fields, report text."""
