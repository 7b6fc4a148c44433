-- The analysis of the field catalogue.
WITH fields AS ${described_catalog} FROM ${analysed}
