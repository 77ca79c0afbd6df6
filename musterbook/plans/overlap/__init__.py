"""Membership overlap between servers, including the main overlap report."""
