"""Readers and writers for the appointment tables."""
