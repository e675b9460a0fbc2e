"""Investor history: slowly changing dimensions built from the attribute feed, and status snapshots."""
