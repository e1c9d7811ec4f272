"""Shared operator utilities: document block storage, packed data exchange between tasks, words and graphs."""
