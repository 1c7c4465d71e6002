"""Test data builders and slow but simple reference implementations used to verify the jobs."""
