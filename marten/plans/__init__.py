"""End-to-end analyses, one module per subject area."""
