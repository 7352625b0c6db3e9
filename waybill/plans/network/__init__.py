"""Freight flows, routes and hubs in the city network."""
