"""Marketplace business logic, written as DataFrame transformations independent of storage paths."""
