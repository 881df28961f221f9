"""Readers and writers: input tables, CSV files, delivery folders, stored tables and saved models."""
