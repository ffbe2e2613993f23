"""Column expressions shared by the checks."""

from assay.functions.columns import (
    OPEN_END, all_same, distinct_sketch, as_text, email_key, is_blank, ntz,
    null_or_blank, open_end, phone_key, same, split_csv_line, sql_type_name,
    strict_date, with_email_key,
)
