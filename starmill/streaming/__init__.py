"""Structured Streaming front ends: landing files, bronze delivery and running reports."""
