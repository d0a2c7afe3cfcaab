"""Layered models: bronze staging views, silver current-state tables, gold
marts, reports, the quality suite and the end-to-end refresh."""
