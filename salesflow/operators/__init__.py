"""salesflow operators."""
