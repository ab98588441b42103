"""Shared text operator utilities: Arrow tasks, word hashing, array helpers and document keys."""
