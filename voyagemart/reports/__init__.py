"""Management and data-quality reports."""
