"""Exploratory analysis of stories and comments."""
