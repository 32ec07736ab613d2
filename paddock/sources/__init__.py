"""Readers for landing files, message streams and foreign databases."""
