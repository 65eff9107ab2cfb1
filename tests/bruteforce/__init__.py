"""Brute-force Python reference implementations of the queries that have no SQL equivalent.

They share no code with the library. Each takes the tables as lists of dicts and returns rows as dicts.
"""
