"""Writers for the published formats."""
