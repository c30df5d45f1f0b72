"""Preparing training text: cleaning, classifying, de-duplicating and mixing documents."""
