"""Statistical models of the shift between channels, fitted per entity or across all entities."""
