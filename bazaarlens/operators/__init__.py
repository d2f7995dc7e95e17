"""The analytics, one module per subject."""
