SELECT row_order, upper(first_name[1]) || lower(surname) || '@2025' AS password FROM name_parts
