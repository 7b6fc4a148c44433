-- The model of the fine labels.
WITH examples AS ${fine_examples} FROM ${dense_model}
