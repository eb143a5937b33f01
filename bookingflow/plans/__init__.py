"""Reports, loads, the stay model and runnable jobs over whole tables."""
