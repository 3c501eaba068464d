"""Models fitted on the catalogue: regression, classification, clustering and nearest neighbours."""
