"""Publish snapshots, serve the last good snapshot and render it as metrics text."""
