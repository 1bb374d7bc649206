"""Readers for the stored inputs: tables, pages, catalogs, records and staged CSV."""
