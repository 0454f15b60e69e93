"""Recommender models and their input preparation, implemented as DataFrame transformations."""
