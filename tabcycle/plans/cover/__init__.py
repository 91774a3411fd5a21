"""Forest cover type classification."""
