"""Lazy query plans for the core datasets: enriched orders, customer snapshots, modelling panel."""
