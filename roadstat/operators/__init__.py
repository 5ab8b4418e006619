"""Reusable data operations of the warehouse."""
