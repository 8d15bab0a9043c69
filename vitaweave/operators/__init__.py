"""DataFrame-to-DataFrame operators, independent of where tables are stored."""
