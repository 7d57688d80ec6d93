"""salesflow streaming."""
