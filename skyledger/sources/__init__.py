"""Readers and writers for input data, the bronze layer, catalog tables and exports."""
