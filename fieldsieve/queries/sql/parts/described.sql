-- `records` featured from the samples that they carry.
WITH cells AS (SELECT id, unnest(samples || ['']) AS text FROM records) FROM ${featured}
