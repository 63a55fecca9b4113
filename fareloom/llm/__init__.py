"""Text preprocessing for language model training: filtering, deduplication, decontamination, archives and packing.

Nothing else in the library depends on this package. See `corpus` for how all operators handle edge-case rows.
"""
