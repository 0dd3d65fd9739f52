"""Input tables, delivery selection, and the stored tables the jobs write."""
