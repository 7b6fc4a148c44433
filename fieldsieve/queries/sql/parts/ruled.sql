-- For each of `records`, the combined outcome of the enabled rules.
WITH matches AS (FROM ${matches} WHERE enabled) FROM ${folded}
