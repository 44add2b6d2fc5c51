"""Column-level helpers: strict date parsing, calendar parts and exact money."""
