"""DataFrame -> DataFrame operators: enrichment, reports, discovery, changes, chat, models."""
