"""Pure DataFrame transformations. Nothing in this package reads, writes or collects data."""
