"""Readers and writers for landing files, manifests, lake tables and shared scratch space."""
