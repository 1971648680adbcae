"""Readers, validators and writers of the retention data."""
