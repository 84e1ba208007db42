"""Jobs and per-table entry points that tie sources, operators and sinks together."""
