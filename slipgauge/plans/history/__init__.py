"""Task analyses based on the change history."""
