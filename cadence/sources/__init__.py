"""Inputs and outputs: table readers, JSON feed loaders and the table store."""
