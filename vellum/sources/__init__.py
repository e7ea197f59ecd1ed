"""Inputs: the warehouse tables and the landing stage of JSON Lines files."""
