"""Batch job entry points. Each job reads input tables, writes output tables to a store and returns its main output."""
