SELECT raw.* FROM {{cleaned_bronze}} WHERE is_chosen
