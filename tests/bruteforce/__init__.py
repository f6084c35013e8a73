"""Brute-force reference implementations of the business rules in plain Python, sharing no code with the library.

Each function named after a query takes the tables as lists of dicts and returns the expected rows.
"""
