"""salesflow plans."""
