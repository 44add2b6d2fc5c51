"""Multi-stage jobs: the bronze-silver-gold refresh, incremental loads and SQL access."""
