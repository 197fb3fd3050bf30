"""Exceptions for expected job failures."""


class InputError(Exception):
    """An input is missing or invalid, so the job cannot produce a meaningful result."""


class StoreError(Exception):
    """A stored table is absent or was left half-written."""
