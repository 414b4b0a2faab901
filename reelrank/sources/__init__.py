"""Schema definitions and readers for the service's tables and text exports."""
