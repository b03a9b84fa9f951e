"""Synthetic tables for development and demos, and stored routines."""
