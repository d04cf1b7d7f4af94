"""Dependency analysis of connections that share sources and destinations."""
