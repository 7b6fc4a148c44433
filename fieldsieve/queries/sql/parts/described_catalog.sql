-- The described records of the field catalogue.
WITH records AS ${catalog_records} FROM ${described}
