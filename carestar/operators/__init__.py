"""Warehouse operators: staging, dimensions, keys, timelines, fact, bridges, SCD and checks."""
