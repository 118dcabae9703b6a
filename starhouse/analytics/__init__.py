"""Reports, planning calculations and models on top of the cleaned records."""
