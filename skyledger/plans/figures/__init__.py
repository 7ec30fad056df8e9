"""Ingestion of campaign metrics from uploads and the platform feed."""
