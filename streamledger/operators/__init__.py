"""DataFrame -> DataFrame operators: messages, enrichment, counters, reconciliation,
ordered windows over large groups and the as-of join, quantiles, audit documents and
consecutive numbering."""
