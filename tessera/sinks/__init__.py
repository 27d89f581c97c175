"""Writers for job results."""
