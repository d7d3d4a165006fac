"""Jobs for the append-only landing table and the downstream daily report."""
