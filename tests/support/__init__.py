"""Test data builders and result comparison helpers. All data here is synthetic."""
