"""DataFrame -> DataFrame operators: message checks, versioned dimensions,
fact enrichment, marts and activity analytics."""
