@clean_rows@
