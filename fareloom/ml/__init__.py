"""Tip prediction model and batch inference with user-supplied models."""
