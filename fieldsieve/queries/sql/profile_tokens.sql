SELECT field_id, ${tokens_of_profile} AS tokens FROM ${profile_column_values}
