"""Schemas, typed table loading, the table store and result sinks."""
