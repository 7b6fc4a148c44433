FROM ${profile_column_values}
