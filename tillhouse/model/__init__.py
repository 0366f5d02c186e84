"""Schema definitions for the shop tables, the inbound feeds and the sales warehouse."""
